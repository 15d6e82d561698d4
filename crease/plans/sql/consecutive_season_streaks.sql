-- Maximal runs of consecutive seasons per player.
with s as (select distinct player_id, season_year as season from player_match where season_year is not null),
i as (select *, season - row_number() over (partition by player_id order by season) as g from s)
select player_id, min(season) as first_season, max(season) as last_season, cast(max(season) - min(season) + 1 as integer) as seasons
from i group by player_id, g
