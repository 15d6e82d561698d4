-- The ten bowlers with the lowest career economy.
with t as (
  select bowler as player_id,
         cast(sum(runs_scored + bowler_extras) as bigint) as runs_given,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball group by bowler
), e as (
  select t.player_id, p.player_name as bowler, t.runs_given, t.balls,
         ((200 * t.balls + 6) // 12) / 100.0 as overs,
         ((200 * 100 * t.runs_given + (200 * t.balls + 6) // 12) // nullif(2 * ((200 * t.balls + 6) // 12), 0)) / 100.0 as economy
  from t join players p on p.player_id = t.player_id
), r as (
  select *, cast(row_number() over (order by economy, player_id) as integer) as rank
  from e where balls >= 1 and economy is not null
)
select rank, player_id, bowler, runs_given, overs, economy from r where rank <= 10
