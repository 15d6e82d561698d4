-- Runs and strike rate by batting position.
with resolved as (
  select match_id, over_id, ball_id, innings_no, striker_batting_position, runs_scored, wides, ingested_at from (
    select match_id, over_id, ball_id, innings_no, striker_batting_position, runs_scored, wides, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        striker_batting_position desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last) as _version
    from ball_by_ball) where _version = 1
), t as (
  select striker_batting_position, cast(sum(runs_scored) as bigint) as runs, count(*) filter (where wides = 0) as balls
  from resolved where striker_batting_position is not null group by 1
)
select *, ((200 * 100 * runs + balls) // nullif(2 * balls, 0)) / 100.0 as strike_rate from t
