-- Season run growth plus the percentage change, magnitude rounded, sign kept.
with t as (
  select season, striker as player_id, cast(sum(runs_scored) as bigint) as runs
  from ball_by_ball where season is not null group by season, striker
)
select a.season, n.season as next_season, a.player_id, p.player_name as batsman,
       a.runs, n.runs as next_runs,
       (a.runs + n.runs) / 2.0 as average_runs,
       ((200 * n.runs + a.runs) // nullif(2 * a.runs, 0)) / 100.0 as growth_ratio,
       sign(n.runs - a.runs) * ((200 * abs((n.runs - a.runs) * 100) + a.runs) // nullif(2 * a.runs, 0)) / 100.0 as growth_pct
from t a join t n on n.player_id = a.player_id and n.season = a.season + 1
join players p on p.player_id = a.player_id
