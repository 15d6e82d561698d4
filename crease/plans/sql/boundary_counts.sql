-- Fours and sixes per batsman.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, striker, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, striker, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        striker desc nulls last) as _version
    from ball_by_ball) where _version = 1
), t as (
  select striker as player_id, count(*) filter (where runs_scored = 4) as fours, count(*) filter (where runs_scored = 6) as sixes
  from resolved group by striker
)
select t.player_id, p.player_name as batsman, t.fours, t.sixes, 4 * t.fours + 6 * t.sixes as boundary_runs
from t join players p on p.player_id = t.player_id
