-- Net run rate of every team per season.
with resolved as (
  select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, out_type, season from (
    select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, out_type, season, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        team_batting desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        out_type desc nulls last,
        season desc nulls last) as _version
    from ball_by_ball) where _version = 1
), innings as (
  select match_id, innings_no, max(team_batting) as team_id, sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) as runs,
         case when count(*) filter (where out_type not in ('not out', 'retired hurt')) >= 10 then 120
              else count(*) filter (where coalesce(wides, 0) = 0 and coalesce(noballs, 0) = 0) end as balls
  from resolved where innings_no in (1, 2) group by match_id, innings_no
), seasons as (
  select match_id, max(season) as season from resolved group by match_id having max(season) is not null
), sums as (
  select season, a.team_id, count(*) as matches, cast(sum(a.runs) as bigint) as runs_for, cast(sum(a.balls) as bigint) as balls_for,
         cast(sum(b.runs) as bigint) as runs_against, cast(sum(b.balls) as bigint) as balls_against
  from innings a join innings b on a.match_id = b.match_id and a.innings_no <> b.innings_no and a.team_id <> b.team_id
  join seasons s on s.match_id = a.match_id group by season, a.team_id
)
select *, case when balls_for > 0 and balls_against > 0 then
  cast(round(cast(6 * (runs_for * balls_against - runs_against * balls_for) as decimal(38, 12)) / (balls_for * balls_against), 3) as double) end as net_run_rate
from sums
