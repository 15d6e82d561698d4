-- The ten highest individual innings.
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
  select match_id, innings_no, striker, cast(sum(coalesce(runs_scored, 0)) as bigint) as runs, count(*) filter (where wides = 0) as balls
  from resolved where striker is not null group by match_id, innings_no, striker
), r as (
  select *, cast(row_number() over (order by runs desc, balls, match_id, innings_no, striker) as integer) as rank from i
)
select r.rank, r.match_id, r.innings_no, r.striker as player_id, p.player_name as batsman, r.runs, r.balls
from r left join players p on p.player_id = r.striker where r.rank <= 10
