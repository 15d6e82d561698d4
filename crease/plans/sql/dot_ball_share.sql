-- Share of each bowler's legal balls with no run.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, extra_runs, wides, noballs, bowler, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, extra_runs, wides, noballs, bowler, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        bowler desc nulls last) as _version
    from ball_by_ball) where _version = 1
), t as (
  select bowler as player_id, count(*) filter (where wides = 0 and noballs = 0) as legal_balls,
         count(*) filter (where wides = 0 and noballs = 0 and runs_scored = 0 and extra_runs = 0) as dot_balls
  from resolved group by bowler
)
select t.player_id, p.player_name as bowler, t.legal_balls, t.dot_balls,
       ((200 * 100 * t.dot_balls + t.legal_balls) // nullif(2 * t.legal_balls, 0)) / 100.0 as dot_pct
from t join players p on p.player_id = t.player_id
