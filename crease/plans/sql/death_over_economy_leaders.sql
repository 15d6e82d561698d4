-- The ten most economical bowlers in death overs with at least 60 legal balls.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, wides, noballs, bowler, ingested_at from (
    select match_id, over_id, ball_id, innings_no, runs_scored, wides, noballs, bowler, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        wides desc nulls last,
        noballs desc nulls last,
        bowler desc nulls last) as _version
    from ball_by_ball) where _version = 1
), t as (
  select bowler as player_id, count(*) filter (where wides = 0 and noballs = 0) as legal_balls,
         cast(sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) as bigint) as runs_conceded
  from resolved where innings_no in (1, 2) and over_id between 16 and 20 and bowler is not null group by bowler
), e as (
  select t.*, p.player_name as bowler, ((200 * t.runs_conceded * 6 + t.legal_balls) // (2 * t.legal_balls)) / 100.0 as economy
  from t join players p on p.player_id = t.player_id where t.legal_balls >= 60
), r as (select *, cast(row_number() over (order by economy, player_id) as integer) as rank from e)
select rank, player_id, bowler, legal_balls, runs_conceded, economy from r where rank <= 10
