-- Scoring rate per season, batting team and phase of the innings.
with resolved as (
  select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, season, ingested_at from (
    select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, season, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        team_batting desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        season desc nulls last) as _version
    from ball_by_ball) where _version = 1
), p as (
  select season, team_batting,
         case when over_id between 1 and 6 then 'powerplay' when over_id between 7 and 15 then 'middle'
              when over_id between 16 and 20 then 'death' end as phase,
         coalesce(runs_scored, 0) + coalesce(extra_runs, 0) as r,
         coalesce(wides = 0 and noballs = 0, false) as legal
  from resolved where innings_no in (1, 2) and season is not null and team_batting is not null
), a as (
  select season, team_batting, phase, cast(sum(r) as bigint) as runs, count(*) filter (where legal) as legal_balls
  from p where phase is not null group by all
)
select *, ((200 * runs * 6 + legal_balls) // nullif(2 * legal_balls, 0)) / 100.0 as run_rate from a
