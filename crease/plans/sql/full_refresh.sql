-- Rows written for each of the ten published answers.
select 'most_winning_team' as table_name, count(*) as row_count from (
select match_winner as most_winning_team
from (select match_winner, count(*) as wins from matches group by match_winner)
order by wins desc, match_winner asc nulls last
limit 1
)
union all
select 'season_batting' as table_name, count(*) as row_count from (
select b.season, b.striker as player_id, p.player_name as batsman,
       cast(sum(b.runs_scored) as bigint) as runs,
       cast(count(*) filter (where b.ball_id < 7) as bigint) as balls
from ball_by_ball b join players p on p.player_id = b.striker
where b.season is not null
group by b.season, b.striker, p.player_name
)
union all
select 'season_run_growth' as table_name, count(*) as row_count from (
with t as (
  select season, striker as player_id, cast(sum(runs_scored) as bigint) as runs
  from ball_by_ball where season is not null group by season, striker
)
select a.season, n.season as next_season, a.player_id, p.player_name as batsman,
       a.runs, n.runs as next_runs,
       (a.runs + n.runs) / 2.0 as average_runs,
       ((200 * n.runs + a.runs) // nullif(2 * a.runs, 0)) / 100.0 as growth_ratio
from t a join t n on n.player_id = a.player_id and n.season = a.season + 1
join players p on p.player_id = a.player_id
)
union all
select 'season_wickets' as table_name, count(*) as row_count from (
select b.season, b.bowler as player_id, p.player_name as bowler,
       cast(sum(b.bowler_wicket) as bigint) as wickets
from ball_by_ball b join players p on p.player_id = b.bowler
where b.season is not null
group by b.season, b.bowler, p.player_name
)
union all
select 'season_economy' as table_name, count(*) as row_count from (
with t as (
  select season, bowler as player_id,
         cast(sum(runs_scored + bowler_extras) as bigint) as runs_given,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball where season is not null group by season, bowler
)
select t.season, t.player_id, p.player_name as bowler, t.runs_given,
       ((200 * t.balls + 6) // 12) / 100.0 as overs,
       ((200 * 100 * t.runs_given + (200 * t.balls + 6) // 12) // nullif(2 * ((200 * t.balls + 6) // 12), 0)) / 100.0 as economy
from t join players p on p.player_id = t.player_id
)
union all
select 'player_teams' as table_name, count(*) as row_count from (
select player_name,
       list_sort(coalesce(list(distinct player_team) filter (where player_team is not null), [])) as teams,
       cast(len(coalesce(list(distinct player_team) filter (where player_team is not null), [])) as integer) as team_count
from player_match group by player_name
)
union all
select 'strike_rate_leaders' as table_name, count(*) as row_count from (
with t as (
  select striker as player_id, cast(sum(runs_scored) as bigint) as runs,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball group by striker
)
select t.player_id, p.player_name as batsman, t.runs, t.balls,
       ((200 * 100 * t.runs + t.balls) // nullif(2 * t.balls, 0)) / 100.0 as strike_rate
from t join players p on p.player_id = t.player_id
where t.balls > 100
order by strike_rate desc nulls last, t.player_id
)
union all
select 'economy_ranking' as table_name, count(*) as row_count from (
with t as (
  select bowler as player_id,
         cast(sum(runs_scored + bowler_extras) as bigint) as runs_given,
         cast(count(*) filter (where ball_id < 7) as bigint) as balls
  from ball_by_ball group by bowler
), c as (
  select t.player_id, p.player_name as bowler, t.runs_given,
         ((200 * t.balls + 6) // 12) / 100.0 as overs,
         ((200 * 100 * t.runs_given + (200 * t.balls + 6) // 12) // nullif(2 * ((200 * t.balls + 6) // 12), 0)) / 100.0 as economy
  from t join players p on p.player_id = t.player_id
)
select *, case when economy is null then null
               else cast(rank() over (partition by economy is null order by economy desc) as integer) end as economy_rank
from c
order by economy desc nulls last, player_id
)
union all
select 'toss_win_chance' as table_name, count(*) as row_count from (
select 100.0 * count(*) filter (where toss_winner = match_winner) / nullif(count(*), 0) as winning_chance_for_toss_win
from matches
)
union all
select 'home_away_win_share' as table_name, count(*) as row_count from (
select t.team_id, t.team_name,
       (select count(*) filter (where m.match_winner = t.team_name) / nullif(count(*), 0)::double from matches m where m.team1 = t.team_name) as home_win,
       (select count(*) filter (where m.match_winner = t.team_name) / nullif(count(*), 0)::double from matches m where m.team2 = t.team_name) as away_win
from teams t
)
