-- Toss winner's success by season and choice.
with m as (select distinct * from matches), t as (
  select season_year as season, toss_name, count(*) as matches, count(*) filter (where toss_winner = match_winner) as toss_winner_won
  from m where season_year is not null and match_winner is not null group by 1, 2
)
select *, ((200 * 100 * toss_winner_won + matches) // (2 * matches)) / 100.0 as win_pct from t
