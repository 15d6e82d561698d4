-- Delivery keys sent in more than one version.
with v as (select *, count(*) as c from ball_by_ball group by all)
select match_id, innings_no, over_id, ball_id, count(*) as versions, cast(sum(c) as bigint) as copies,
       min(ingested_at) as first_arrival, max(ingested_at) as last_arrival
from v group by match_id, innings_no, over_id, ball_id having count(*) >= 2
