-- Spells: maximal runs of a bowler's overs in an innings, one every second over.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, noballs, bowler_wicket, bowler, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, noballs, bowler_wicket, bowler, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        bowler_wicket desc nulls last,
        bowler desc nulls last) as _version
    from ball_by_ball) where _version = 1
), o as (
  select match_id, innings_no, bowler, over_id,
         sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) as r,
         coalesce(sum(bowler_wicket), 0) as w,
         count(*) filter (where coalesce(wides = 0 and noballs = 0, false)) as l
  from resolved where bowler is not null group by all
), i as (
  select *, sum(b) over (partition by match_id, innings_no, bowler order by over_id) as s from (
    select *, case when over_id - lag(over_id) over (partition by match_id, innings_no, bowler order by over_id) = 2
              then 0 else 1 end as b from o)
), t as (
  select match_id, innings_no, bowler, min(over_id) as first_over, max(over_id) as last_over, count(*) as overs,
         cast(sum(r) as bigint) as runs_conceded, cast(sum(w) as bigint) as wickets, sum(l) as legal_balls
  from i group by match_id, innings_no, bowler, s
)
select match_id, innings_no, bowler as player_id, first_over, last_over, overs, runs_conceded, wickets,
       ((200 * runs_conceded * 6 + legal_balls) // nullif(2 * legal_balls, 0)) / 100.0 as economy
from t
