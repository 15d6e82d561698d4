-- Runs needed and required run rate after each over of the second innings.
with resolved as (
  select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, out_type, ingested_at from (
    select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, out_type, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        team_batting desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        out_type desc nulls last) as _version
    from ball_by_ball) where _version = 1
), o as (
  select match_id, over_id,
         sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) as over_runs,
         count(*) filter (where coalesce(wides = 0 and noballs = 0, false)) as over_legal
  from resolved where innings_no = 2 group by match_id, over_id
), f as (
  select match_id, cast(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) as bigint) + 1 as target
  from resolved where innings_no = 1 group by match_id
), c as (
  select o.match_id, o.over_id, f.target,
         cast(sum(over_runs) over w as bigint) as runs_so_far,
         cast(sum(over_legal) over w as bigint) as legal_so_far
  from o join f using (match_id)
  window w as (partition by o.match_id order by o.over_id rows between unbounded preceding and current row)
)
select match_id, over_id, target, runs_so_far, legal_so_far,
       target - runs_so_far as runs_needed, 120 - legal_so_far as balls_left,
       case when 120 - legal_so_far > 0 and target - runs_so_far > 0
            then ((200 * (target - runs_so_far) * 6 + (120 - legal_so_far)) // (2 * (120 - legal_so_far))) / 100.0 end as required_rate
from c
