-- Career runs per dismissal.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, out_type, striker, player_out, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, out_type, striker, player_out, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        out_type desc nulls last,
        striker desc nulls last,
        player_out desc nulls last) as _version
    from ball_by_ball) where _version = 1
), b as (
  select striker as player_id, cast(sum(runs_scored) as bigint) as runs, count(*) filter (where wides = 0) as balls_faced
  from resolved group by striker
), o as (
  select player_out as player_id, count(*) as dismissals from resolved
  where player_out is not null and out_type <> 'retired hurt' group by player_out
)
select b.player_id, p.player_name as batsman, b.runs, b.balls_faced, coalesce(o.dismissals, 0) as dismissals,
       ((200 * b.runs + o.dismissals) // nullif(2 * o.dismissals, 0)) / 100.0 as batting_average
from b join players p on p.player_id = b.player_id left join o on o.player_id = b.player_id
