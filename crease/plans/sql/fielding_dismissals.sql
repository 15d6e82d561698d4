-- Catches, run outs and stumpings per fielder.
with resolved as (
  select match_id, over_id, ball_id, innings_no, out_type, fielders, ingested_at from (
    select match_id, over_id, ball_id, innings_no, out_type, fielders, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        out_type desc nulls last,
        fielders desc nulls last) as _version
    from ball_by_ball) where _version = 1
), t as (
  select fielders as player_id, count(*) filter (where out_type = 'caught') as catches,
         count(*) filter (where out_type = 'run out') as run_outs, count(*) filter (where out_type = 'stumped') as stumpings
  from resolved where fielders is not null group by fielders
)
select t.player_id, p.player_name as fielder, t.catches, t.run_outs, t.stumpings, t.catches + t.run_outs + t.stumpings as total
from t join players p on p.player_id = t.player_id
