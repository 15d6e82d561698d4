-- Batting by the batsman's five-year age band at the match.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, striker, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, striker, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        striker desc nulls last) as _version
    from ball_by_ball) where _version = 1
), a as (
  select match_id, player_id, max(age_as_on_match) as age
  from (select distinct match_id, player_id, age_as_on_match from player_match)
  group by match_id, player_id having count(*) = 1 and max(age_as_on_match) is not null
), t as (
  select cast(5 * floor(a.age / 5) as integer) as age_band, cast(sum(r.runs_scored) as bigint) as runs,
         count(*) filter (where r.wides = 0) as balls
  from resolved r join a on a.match_id = r.match_id and a.player_id = r.striker group by 1
)
select *, ((200 * 100 * runs + balls) // nullif(2 * balls, 0)) / 100.0 as strike_rate from t
