-- Running career run total per batsman, match by match.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, match_date, striker, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, match_date, striker, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        match_date desc nulls last,
        striker desc nulls last) as _version
    from ball_by_ball) where _version = 1
), d as (
  select match_id, max(match_date) as match_date from resolved group by match_id having max(match_date) is not null
), m as (
  select r.striker as player_id, r.match_id, d.match_date, cast(sum(coalesce(r.runs_scored, 0)) as bigint) as match_runs
  from resolved r join d using (match_id) where r.striker is not null group by r.striker, r.match_id, d.match_date
)
select player_id, match_id, match_date, match_runs,
       cast(sum(match_runs) over w as bigint) as career_runs, count(*) over w as career_matches
from m window w as (partition by player_id order by match_date, match_id rows between unbounded preceding and current row)
