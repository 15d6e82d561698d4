-- Players with birth dates parsed.
select player_id, player_name, case when regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(dob, '%m/%d/%Y')::date end as dob, batting_hand, bowling_skill, country_name from players
