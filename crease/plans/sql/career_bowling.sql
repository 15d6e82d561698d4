-- Career runs conceded, decimal overs and economy per bowler.
with t as (
  select bowler as player_id,
         cast(sum(runs_scored + bowler_extras) as bigint) as runs_given,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball group by bowler
)
select t.player_id, p.player_name as bowler, t.runs_given,
       ((200 * t.balls + 6) // 12) / 100.0 as overs,
       ((200 * 100 * t.runs_given + (200 * t.balls + 6) // 12) // nullif(2 * ((200 * t.balls + 6) // 12), 0)) / 100.0 as economy
from t join players p on p.player_id = t.player_id
