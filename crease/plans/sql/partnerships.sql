-- Batting partnerships: maximal runs of balls with the same two batsmen.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, extra_runs, wides, noballs, striker, non_striker, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, extra_runs, wides, noballs, striker, non_striker, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        striker desc nulls last,
        non_striker desc nulls last) as _version
    from ball_by_ball) where _version = 1
), b as (
  select match_id, innings_no, over_id, ball_id, least(striker, non_striker) as batter_1, greatest(striker, non_striker) as batter_2,
         coalesce(runs_scored, 0) + coalesce(extra_runs, 0) as r,
         coalesce(wides = 0 and noballs = 0, false) as legal
  from resolved where striker is not null and non_striker is not null
), f as (
  select *, case when lag(batter_1) over w is null or lag(batter_1) over w <> batter_1 or lag(batter_2) over w <> batter_2 then 1 else 0 end as s
  from b window w as (partition by match_id, innings_no order by over_id, ball_id)
), n as (
  select *, cast(sum(s) over (partition by match_id, innings_no order by over_id, ball_id rows between unbounded preceding and current row) as integer) as seq from f
)
select match_id, innings_no, seq, min(batter_1) as batter_1, min(batter_2) as batter_2, cast(sum(r) as bigint) as runs,
       count(*) filter (where legal) as balls, min(over_id) as start_over, max(over_id) as end_over
from n group by match_id, innings_no, seq
