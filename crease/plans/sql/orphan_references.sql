-- References that point at no existing row, per relation.
with o as (
  select 'ball_by_ball.striker' as relation, striker as v from ball_by_ball where striker is not null and striker not in (select player_id from players)
  union all select 'ball_by_ball.non_striker', non_striker from ball_by_ball where non_striker is not null and non_striker not in (select player_id from players)
  union all select 'ball_by_ball.bowler', bowler from ball_by_ball where bowler is not null and bowler not in (select player_id from players)
  union all select 'ball_by_ball.team_batting', team_batting from ball_by_ball where team_batting is not null and team_batting not in (select team_id from teams)
  union all select 'ball_by_ball.team_bowling', team_bowling from ball_by_ball where team_bowling is not null and team_bowling not in (select team_id from teams)
  union all select 'ball_by_ball.match_id', match_id from ball_by_ball where match_id is not null and match_id not in (select match_id from matches)
  union all select 'player_match.player_id', player_id from player_match where player_id is not null and player_id not in (select player_id from players)
  union all select 'player_match.match_id', match_id from player_match where match_id is not null and match_id not in (select match_id from matches)
), n as (
  select 'matches.team1' as relation, team1 as v from matches where team1 is not null and team1 not in (select team_name from teams)
  union all select 'matches.team2', team2 from matches where team2 is not null and team2 not in (select team_name from teams)
), a as (
  select relation, count(*) as orphan_rows, count(distinct v) as orphan_values from o group by relation
  union all
  select relation, count(*), count(distinct v) from n group by relation
), l(relation) as (values ('ball_by_ball.striker'), ('ball_by_ball.non_striker'), ('ball_by_ball.bowler'),
  ('ball_by_ball.team_batting'), ('ball_by_ball.team_bowling'), ('ball_by_ball.match_id'), ('player_match.player_id'),
  ('player_match.match_id'), ('matches.team1'), ('matches.team2'))
select l.relation, coalesce(a.orphan_rows, 0) as orphan_rows, coalesce(a.orphan_values, 0) as orphan_values
from l left join a using (relation)
