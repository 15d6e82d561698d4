-- Each delivery with its valid-ball flag and runs charged to the bowler.
select match_id, innings_no, over_id, ball_id, season, striker, bowler,
       cast(ball_id < 7 as integer) as valid_ball,
       runs_scored + bowler_extras as runs_given
from ball_by_ball
