-- Matches, wins and results of each captain with each team.
with pm as (select distinct playermatch_key, match_id, player_captain, player_team, isplayers_team_won from player_match
            where player_captain is not null and player_team is not null), t as (
  select player_captain as captain, player_team as team, count(distinct match_id) as matches,
         count(distinct match_id) filter (where isplayers_team_won = 1) as wins,
         count(distinct match_id) filter (where isplayers_team_won is not null) as results
  from pm group by 1, 2
)
select *, ((200 * 100 * wins + results) // nullif(2 * results, 0)) / 100.0 as win_pct from t
