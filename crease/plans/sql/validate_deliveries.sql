-- Rows of ball_by_ball failing each delivery rule.
with r as (
  select 'null_striker' as rule, 0 as pos, count(*) filter (where striker is null) as failed_rows from ball_by_ball
  union all select 'null_bowler', 1, count(*) filter (where bowler is null) from ball_by_ball
  union all select 'unknown_striker', 2, count(*) filter (where striker is not null and striker not in (select player_id from players)) from ball_by_ball
  union all select 'unknown_bowler', 3, count(*) filter (where bowler is not null and bowler not in (select player_id from players)) from ball_by_ball
  union all select 'null_season', 4, count(*) filter (where season is null) from ball_by_ball
  union all select 'null_runs', 5, count(*) filter (where runs_scored is null) from ball_by_ball
  union all select 'runs_out_of_range', 6, count(*) filter (where runs_scored is not null and runs_scored not between 0 and 6) from ball_by_ball
  union all select 'ball_out_of_range', 7, count(*) filter (where ball_id not between 1 and 10 or over_id not between 1 and 20) from ball_by_ball
)
select rule, failed_rows from r order by pos
