-- Career runs, valid balls and strike rate per batsman.
with t as (
  select striker as player_id, cast(sum(runs_scored) as bigint) as runs,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball group by striker
)
select t.player_id, p.player_name as batsman, t.runs, t.balls,
       ((200 * 100 * t.runs + t.balls) // nullif(2 * t.balls, 0)) / 100.0 as strike_rate
from t join players p on p.player_id = t.player_id
