-- Runs and wickets per over, and cumulative through each innings.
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
  select match_id, innings_no, over_id,
         cast(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) as bigint) as over_runs,
         count(*) filter (where out_type not in ('not out', 'retired hurt')) as over_wickets
  from resolved group by match_id, innings_no, over_id
)
select *, cast(sum(over_runs) over w as bigint) as total_runs, cast(sum(over_wickets) over w as bigint) as total_wickets
from o window w as (partition by match_id, innings_no order by over_id rows between unbounded preceding and current row)
