-- League table per season.
with m as (select distinct * from matches), s as (
  select season_year, team1 as team, match_winner from m where season_year is not null
  union all
  select season_year, team2, match_winner from m where season_year is not null
), t as (
  select season_year as season, team, count(*) as played, count(*) filter (where match_winner = team) as won,
         count(*) filter (where match_winner is null) as no_result
  from s group by 1, 2
)
select season, team, played, won, played - won - no_result as lost, no_result, 2 * won + no_result as points from t
