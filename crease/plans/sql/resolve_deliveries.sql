-- One row per delivery key: the latest arrival, ties broken by the other columns.
with resolved as (
  select * exclude (_version) from (
    select *, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last, team_batting desc nulls last, team_bowling desc nulls last,
        striker_batting_position desc nulls last, extra_type desc nulls last, runs_scored desc nulls last,
        extra_runs desc nulls last, wides desc nulls last, legbyes desc nulls last, byes desc nulls last,
        noballs desc nulls last, penalty desc nulls last, bowler_extras desc nulls last, out_type desc nulls last,
        caught desc nulls last, bowled desc nulls last, run_out desc nulls last, lbw desc nulls last,
        retired_hurt desc nulls last, stumped desc nulls last, caught_and_bowled desc nulls last,
        hit_wicket desc nulls last, obstructingfeild desc nulls last, bowler_wicket desc nulls last,
        match_date desc nulls last, season desc nulls last, striker desc nulls last, non_striker desc nulls last,
        bowler desc nulls last, player_out desc nulls last, fielders desc nulls last) as _version
    from ball_by_ball) where _version = 1
)
select * from resolved
