-- Deliveries as declared, match_date as text.
select * replace (cast(match_date as varchar) as match_date) from ball_by_ball
