-- The leading wicket takers of each season, ties kept.
with sw as (
  select b.season, b.bowler as player_id, p.player_name as bowler,
         cast(sum(b.bowler_wicket) as bigint) as wickets
  from ball_by_ball b join players p on p.player_id = b.bowler
  where b.season is not null
  group by b.season, b.bowler, p.player_name
)
select sw.* from sw join (select season, max(wickets) as wickets from sw group by season) m
  on m.season = sw.season and m.wickets = sw.wickets
