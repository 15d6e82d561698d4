-- Season batting with a dense rank by runs within each season.
with sb as (
  select b.season, b.striker as player_id, p.player_name as batsman,
         cast(sum(b.runs_scored) as bigint) as runs,
         cast(count(*) filter (where b.ball_id < 7) as bigint) as balls
  from ball_by_ball b join players p on p.player_id = b.striker
  where b.season is not null
  group by b.season, b.striker, p.player_name
)
select *, case when runs is null then null
               else cast(dense_rank() over (partition by season, runs is null order by runs desc) as integer) end as run_rank
from sb
