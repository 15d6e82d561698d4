-- Each batsman against each cleaned bowling style.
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
), pairs as (
  select striker, bowler, count(*) filter (where wides = 0) as balls, cast(coalesce(sum(runs_scored), 0) as bigint) as runs,
         count(*) filter (where bowler_wicket = 1 and player_out = striker) as dismissals
  from resolved where striker is not null and bowler is not null group by striker, bowler
), styles as (
  select player_id, case when upper(s) in ('N/A', 'NULL') then null when s = 'Right-arm medium fast' then 'Right-arm medium-fast' else s end as skill
  from (select player_id, nullif(regexp_replace(regexp_replace(bowling_skill, '^\x{FFFD}', ''), '^\s+|\s+$', '', 'g'), '') as s from players)
), t as (
  select p.striker as player_id, coalesce(st.skill, 'unknown') as bowling_style, cast(sum(p.balls) as bigint) as balls,
         cast(sum(p.runs) as bigint) as runs, cast(sum(p.dismissals) as bigint) as dismissals
  from pairs p left join styles st on st.player_id = p.bowler group by 1, 2
)
select t.player_id, pl.player_name as batsman, t.bowling_style, t.balls, t.runs, t.dismissals,
       ((200 * 100 * t.runs + t.balls) // nullif(2 * t.balls, 0)) / 100.0 as strike_rate
from t join players pl on pl.player_id = t.player_id
