-- Career bowling average and strike rate.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, noballs, bowler_wicket, bowler, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, noballs, bowler_wicket, bowler, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        bowler_wicket desc nulls last,
        bowler desc nulls last) as _version
    from ball_by_ball) where _version = 1
), t as (
  select bowler as player_id, cast(sum(bowler_wicket) as bigint) as wickets,
         cast(sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) as bigint) as runs_conceded,
         count(*) filter (where wides = 0 and noballs = 0) as legal_balls
  from resolved group by bowler
)
select t.player_id, p.player_name as bowler, t.wickets, t.runs_conceded, t.legal_balls,
       ((200 * t.runs_conceded + t.wickets) // nullif(2 * t.wickets, 0)) / 100.0 as bowling_average,
       ((200 * t.legal_balls + t.wickets) // nullif(2 * t.wickets, 0)) / 100.0 as bowling_strike_rate
from t join players p on p.player_id = t.player_id
