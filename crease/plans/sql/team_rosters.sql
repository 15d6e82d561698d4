-- The distinct player ids of each team in each season.
select season_year as season, player_team as team, list_sort(list(distinct player_id)) as players,
       cast(count(distinct player_id) as integer) as squad_size
from player_match where season_year is not null and player_team is not null group by 1, 2
