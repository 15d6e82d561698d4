-- Rows landed for each input table.
select 'players' as table_name, count(*) as row_count from players
union all select 'teams', count(*) from teams
union all select 'matches', count(*) from matches
union all select 'player_match', count(*) from player_match
union all select 'ball_by_ball', count(*) from ball_by_ball
