-- Innings, fifties, hundreds and best score per batsman.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, striker, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, striker, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        striker desc nulls last) as _version
    from ball_by_ball) where _version = 1
), i as (
  select match_id, innings_no, striker, sum(coalesce(runs_scored, 0)) as runs
  from resolved where striker is not null group by match_id, innings_no, striker
), t as (
  select striker as player_id, count(*) as innings, count(*) filter (where runs between 50 and 99) as fifties,
         count(*) filter (where runs >= 100) as hundreds, cast(max(runs) as bigint) as best
  from i group by striker
)
select t.player_id, p.player_name as batsman, t.innings, t.fifties, t.hundreds, t.best
from t join players p on p.player_id = t.player_id
