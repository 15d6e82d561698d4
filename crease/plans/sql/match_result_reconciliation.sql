-- Recorded winners beside those that the deliveries add up to.
with resolved as (
  select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, out_type, ingested_at from (
    select match_id, over_id, ball_id, innings_no, team_batting, runs_scored, extra_runs, wides, noballs, out_type, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        team_batting desc nulls last,
        runs_scored desc nulls last,
        extra_runs desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        out_type desc nulls last) as _version
    from ball_by_ball) where _version = 1
), innings as (
  select match_id, innings_no, max(team_batting) as team_batting,
         cast(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) as bigint) as total_runs,
         count(*) filter (where out_type not in ('not out', 'retired hurt')) as wickets,
         count(*) filter (where coalesce(wides, 0) = 0 and coalesce(noballs, 0) = 0) as legal_balls
  from resolved group by match_id, innings_no
), m as (
  select distinct match_id, match_winner from matches
), scored as (
  select m.match_id, m.match_winner, a.total_runs as runs_1, b.total_runs as runs_2, t.team_name as scored_winner
  from m left join innings a on a.match_id = m.match_id and a.innings_no = 1
  left join innings b on b.match_id = m.match_id and b.innings_no = 2
  left join teams t on t.team_id = case when a.total_runs > b.total_runs then a.team_batting
                                        when b.total_runs > a.total_runs then b.team_batting end
)
select *, case when match_winner is null then 'no winner recorded'
               when runs_1 is null or runs_2 is null then 'no score'
               when runs_1 = runs_2 then 'level'
               when scored_winner is null then 'unknown side'
               when match_winner = scored_winner then 'agrees'
               else 'differs' end as status
from scored
