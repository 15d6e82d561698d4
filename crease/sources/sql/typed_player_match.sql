-- Line-ups with birth dates parsed.
select playermatch_key, match_id, player_id, player_name, case when regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(dob, '%m/%d/%Y')::date end as dob, batting_hand, bowling_skill, country_name, role_desc,
       player_team, opposite_team, season_year, is_manofthematch, age_as_on_match, isplayers_team_won, player_captain,
       opposite_captain, player_keeper, opposite_keeper
from player_match
