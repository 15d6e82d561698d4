-- The 2017 rows of season batting.
select * from (
select b.season, b.striker as player_id, p.player_name as batsman,
       cast(sum(b.runs_scored) as bigint) as runs,
       cast(count(*) filter (where b.ball_id < 7) as bigint) as balls
from ball_by_ball b join players p on p.player_id = b.striker
where b.season is not null
group by b.season, b.striker, p.player_name
) where season = 2017
