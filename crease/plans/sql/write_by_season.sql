-- Rows per season of the four per-season answers.
select 'season_batting' as table_name, season, count(*) as row_count from (
select b.season, b.striker as player_id, p.player_name as batsman,
       cast(sum(b.runs_scored) as bigint) as runs,
       cast(count(*) filter (where b.ball_id < 7) as bigint) as balls
from ball_by_ball b join players p on p.player_id = b.striker
where b.season is not null
group by b.season, b.striker, p.player_name
) group by season
union all
select 'season_wickets' as table_name, season, count(*) as row_count from (
select b.season, b.bowler as player_id, p.player_name as bowler,
       cast(sum(b.bowler_wicket) as bigint) as wickets
from ball_by_ball b join players p on p.player_id = b.bowler
where b.season is not null
group by b.season, b.bowler, p.player_name
) group by season
union all
select 'season_economy' as table_name, season, count(*) as row_count from (
with t as (
  select season, bowler as player_id,
         cast(sum(runs_scored + bowler_extras) as bigint) as runs_given,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball where season is not null group by season, bowler
)
select t.season, t.player_id, p.player_name as bowler, t.runs_given,
       ((200 * t.balls + 6) // 12) / 100.0 as overs,
       ((200 * 100 * t.runs_given + (200 * t.balls + 6) // 12) // nullif(2 * ((200 * t.balls + 6) // 12), 0)) / 100.0 as economy
from t join players p on p.player_id = t.player_id
) group by season
union all
select 'season_run_growth' as table_name, season, count(*) as row_count from (
with t as (
  select season, striker as player_id, cast(sum(runs_scored) as bigint) as runs
  from ball_by_ball where season is not null group by season, striker
)
select a.season, n.season as next_season, a.player_id, p.player_name as batsman,
       a.runs, n.runs as next_runs,
       (a.runs + n.runs) / 2.0 as average_runs,
       ((200 * n.runs + a.runs) // nullif(2 * a.runs, 0)) / 100.0 as growth_ratio
from t a join t n on n.player_id = a.player_id and n.season = a.season + 1
join players p on p.player_id = a.player_id
) group by season
