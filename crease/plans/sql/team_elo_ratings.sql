-- Elo ratings after replaying decided, dated matches in (date, match) order.
with recursive d as (
  select distinct match_id, match_date, team1, team2, match_winner from matches
), m as (
  select row_number() over (order by day, match_id) as n, team1, team2,
         case when match_winner = team1 then 1.0 else 0.0 end as s1
  from (
    select *, case when regexp_full_match(match_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(match_date, '%m/%d/%Y')::date end as day
    from d
  ) where day is not null and match_winner is not null
), r(n, ratings, played) as (
  select 0::bigint, map()::map(varchar, double), map()::map(varchar, bigint)
  union all
  select r.n + 1,
         map_concat(r.ratings, map([m.team1], [coalesce(r.ratings[m.team1], 1500.0)
                + 20 * (m.s1 - 1 / (1 + power(10, (coalesce(r.ratings[m.team2], 1500.0) - coalesce(r.ratings[m.team1], 1500.0)) / 400)))]),
                map([m.team2], [coalesce(r.ratings[m.team2], 1500.0)
                - 20 * (m.s1 - 1 / (1 + power(10, (coalesce(r.ratings[m.team2], 1500.0) - coalesce(r.ratings[m.team1], 1500.0)) / 400)))])),
         map_concat(r.played, map([m.team1], [coalesce(r.played[m.team1], 0) + 1]),
                map([m.team2], [coalesce(r.played[m.team2], 0) + case when m.team2 = m.team1 then 0 else 1 end]))
  from r join m on m.n = r.n + 1
), last as (select * from r order by n desc limit 1)
select k.key as team, k.value as rating, p.value as matches
from last, unnest(map_entries(last.ratings)) as t(k), unnest(map_entries(last.played)) as u(p)
where k.key = p.key
