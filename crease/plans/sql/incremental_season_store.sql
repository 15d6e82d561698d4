-- Rows per season held by the store once every arrival day is in.
select season, count(*) as row_count from ball_by_ball group by season
