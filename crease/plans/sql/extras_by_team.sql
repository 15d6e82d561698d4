-- Extras conceded by each bowling team per season.
with resolved as (
  select match_id, over_id, ball_id, innings_no, team_bowling, extra_runs, wides, legbyes, byes, noballs, penalty, season, ingested_at from (
    select match_id, over_id, ball_id, innings_no, team_bowling, extra_runs, wides, legbyes, byes, noballs, penalty, season, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        team_bowling desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        legbyes desc nulls last,
        byes desc nulls last,
        noballs desc nulls last,
        penalty desc nulls last,
        season desc nulls last) as _version
    from ball_by_ball) where _version = 1
)
select season, team_bowling, cast(sum(wides) as bigint) as wides, cast(sum(noballs) as bigint) as noballs,
       cast(sum(byes) as bigint) as byes, cast(sum(legbyes) as bigint) as legbyes, cast(sum(penalty) as bigint) as penalty,
       cast(sum(extra_runs) as bigint) as total_extras
from resolved where season is not null and team_bowling is not null group by season, team_bowling
