-- Balls, runs and dismissals of every batsman against every bowler.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, bowler_wicket, striker, bowler, player_out, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, bowler_wicket, striker, bowler, player_out, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        bowler_wicket desc nulls last,
        striker desc nulls last,
        bowler desc nulls last,
        player_out desc nulls last) as _version
    from ball_by_ball) where _version = 1
)
select striker, bowler, count(*) filter (where wides = 0) as balls, cast(coalesce(sum(runs_scored), 0) as bigint) as runs,
       count(*) filter (where bowler_wicket = 1 and player_out = striker) as dismissals
from resolved where striker is not null and bowler is not null group by striker, bowler
