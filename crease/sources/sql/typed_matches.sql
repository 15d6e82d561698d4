-- Matches with match dates parsed.
select match_id, team1, team2,
       case when regexp_full_match(match_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(match_date, '%m/%d/%Y')::date end as match_date,
       season_year, venue_name, city_name, country_name, toss_winner, match_winner, toss_name, win_type, outcome_type,
       manofmach, win_margin, country_id
from matches
