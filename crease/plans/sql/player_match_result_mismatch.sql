-- Line-up rows whose won flag disagrees with the match result.
with m as (select distinct match_id, match_winner from matches),
l as (select distinct playermatch_key, match_id, player_id, player_team, isplayers_team_won from player_match where player_team is not null)
select l.playermatch_key, l.match_id, l.player_id, l.player_team, m.match_winner, l.isplayers_team_won
from l join m using (match_id)
where l.isplayers_team_won is distinct from (case when m.match_winner is null then null else (m.match_winner = l.player_team)::int end)
