-- Players with cleaned texts, parsed birth dates, fixed labels and countries.
with c as (
  select player_id,
         nullif(regexp_replace(regexp_replace(player_name, '^\x{FFFD}', ''), '^\s+|\s+$', '', 'g'), '') as player_name,
         nullif(regexp_replace(regexp_replace(dob, '^\x{FFFD}', ''), '^\s+|\s+$', '', 'g'), '') as dob,
         nullif(regexp_replace(regexp_replace(batting_hand, '^\x{FFFD}', ''), '^\s+|\s+$', '', 'g'), '') as batting_hand,
         nullif(regexp_replace(regexp_replace(bowling_skill, '^\x{FFFD}', ''), '^\s+|\s+$', '', 'g'), '') as bowling_skill,
         nullif(regexp_replace(regexp_replace(country_name, '^\x{FFFD}', ''), '^\s+|\s+$', '', 'g'), '') as country_name
  from players
)
select player_id, player_name,
       case when regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(dob, '%m/%d/%Y')::date end as dob,
       case when batting_hand = 'Right-handed' then 'Right-hand bat' else batting_hand end as batting_hand,
       case when upper(bowling_skill) in ('N/A', 'NULL') then null
            when bowling_skill = 'Right-arm medium fast' then 'Right-arm medium-fast' else bowling_skill end as bowling_skill,
       case country_name when 'Austrailia' then 'Australia' when 'Sri lanka' then 'Sri Lanka'
            when 'Newzealand' then 'New Zealand' else country_name end as country_name
from c
