-- Longest run of consecutive wins per team, in date order.
with m as (select distinct * from matches), d as (
  select * from (
    select match_id, match_winner, team1, team2,
           case when regexp_full_match(match_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(match_date, '%m/%d/%Y')::date end as day
    from m) where day is not null
), s as (
  select distinct team, day, match_id, coalesce(match_winner = team, false) as won
  from (select team1 as team, * from d union all select team2 as team, * from d)
), n as (
  select *, row_number() over (partition by team order by day, match_id) - sum(won::int) over (partition by team order by day, match_id rows between unbounded preceding and current row) as island
  from s
), k as (
  select team, island, count(*) as length, min(day) as start_day, arg_min(match_id, (day, match_id)) as start_match
  from n where won group by team, island
), b as (
  select team, length, start_match, row_number() over (partition by team order by length desc, start_day, start_match) as r from k
)
select p.team, p.matches, coalesce(b.length, 0) as longest_win_streak, b.start_match as streak_start_match
from (select team, count(*) as matches from s group by team) p left join b on b.team = p.team and b.r = 1
