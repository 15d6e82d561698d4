-- Runs and deliveries by season and batting team, with subtotals and a total.
with resolved as (
  select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, season, ingested_at from (
    select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, season, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        team_batting desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        season desc nulls last) as _version
    from ball_by_ball) where _version = 1
), d as (
  select season, team_batting, coalesce(runs_scored, 0) + coalesce(extra_runs, 0) as r
  from resolved where season is not null and team_batting is not null
)
select 'team' as level, season, team_batting, cast(sum(r) as bigint) as runs, count(*) as deliveries from d group by season, team_batting
union all
select 'season', season, null, cast(sum(r) as bigint), count(*) from d group by season
union all
select 'all', null, null, cast(sum(r) as bigint), count(*) from d
