-- Smallest player id reachable through shared sides (same match and team).
with recursive e as (
  select distinct a.player_id as x, b.player_id as y
  from player_match a join player_match b on a.match_id = b.match_id and a.player_team = b.player_team
  where a.player_team is not null
), r(x, y) as (
  select player_id, player_id from (select distinct player_id from player_match)
  union
  select r.x, e.y from r join e on e.x = r.y
)
select x as player_id, min(y) as component_id from r group by x
