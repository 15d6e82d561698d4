-- How often the chasing side wins at each venue.
with m as (select distinct match_id, venue_name, team1, team2, toss_winner, toss_name, match_winner from matches
           where match_winner is not null and toss_name in ('bat', 'field')),
t as (
  select venue_name, count(*) as matches,
         count(*) filter (where match_winner = case when toss_name = 'field' then toss_winner
                                                    when toss_winner = team1 then team2 else team1 end) as chasing_wins
  from m group by venue_name
)
select *, ((200 * 100 * chasing_wins + matches) // (2 * matches)) / 100.0 as chase_win_pct from t
