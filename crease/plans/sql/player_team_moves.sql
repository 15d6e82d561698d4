-- Appearances, team changes, first and last team per player.
with r as (select distinct player_id, match_id, season_year, player_team from player_match where player_team is not null),
o as (
  select *, row_number() over w as pos, lag(player_team) over w as prev
  from r window w as (partition by player_id order by season_year nulls first, match_id, player_team)
)
select player_id, count(*) as appearances, count(*) filter (where prev is not null and prev <> player_team) as moves,
       arg_min(player_team, pos) as first_team, arg_max(player_team, pos) as last_team,
       count(distinct player_team) as distinct_teams
from o group by player_id
