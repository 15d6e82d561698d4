-- Dismissals per season and mode with the mode's share of the season.
with resolved as (
  select match_id, over_id, ball_id, innings_no, out_type, season, ingested_at from (
    select match_id, over_id, ball_id, innings_no, out_type, season, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        out_type desc nulls last,
        season desc nulls last) as _version
    from ball_by_ball) where _version = 1
), d as (
  select season, out_type, count(*) as dismissals from resolved
  where season is not null and out_type <> 'not out' group by season, out_type
)
select season, out_type, dismissals,
       ((200 * dismissals * 100 + sum(dismissals) over (partition by season)) // (2 * sum(dismissals) over (partition by season))) / 100.0 as share_pct
from d
