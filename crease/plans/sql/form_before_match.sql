-- Form of everyone in a line-up as it stood before the match.
with resolved as (
  select match_id, over_id, ball_id, innings_no, runs_scored, bowler_wicket, match_date, striker, bowler from (
    select match_id, over_id, ball_id, innings_no, runs_scored, bowler_wicket, match_date, striker, bowler, ingested_at, row_number() over (
      partition by match_id, innings_no, over_id, ball_id
      order by ingested_at desc nulls last,
        runs_scored desc nulls last,
        bowler_wicket desc nulls last,
        match_date desc nulls last,
        striker desc nulls last,
        bowler desc nulls last) as _version
    from ball_by_ball) where _version = 1
), dated as (
  select match_id, max(match_date) as match_date from resolved group by match_id having max(match_date) is not null
), batted as (
  select striker as player_id, match_id, d.match_date, sum(coalesce(runs_scored, 0)) as runs
  from resolved join dated d using (match_id) where striker is not null group by striker, match_id, d.match_date
), bowled as (
  select bowler as player_id, match_id, d.match_date, sum(coalesce(bowler_wicket, 0)) as wickets
  from resolved join dated d using (match_id) where bowler is not null group by bowler, match_id, d.match_date
), asked as (
  select distinct match_id, player_id, match_date from player_match left join dated using (match_id)
), batting as (
  select a.match_id, a.player_id, b.match_id as earlier, b.runs,
         row_number() over (partition by a.match_id, a.player_id order by b.match_date desc, b.match_id desc) as back
  from asked a join batted b on a.player_id = b.player_id and (b.match_date, b.match_id) < (a.match_date, a.match_id)
), bowling as (
  select a.match_id, a.player_id, b.wickets,
         row_number() over (partition by a.match_id, a.player_id order by b.match_date desc, b.match_id desc) as back
  from asked a join bowled b on a.player_id = b.player_id and (b.match_date, b.match_id) < (a.match_date, a.match_id)
)
select match_id, player_id, last_match_id, batting_form, wickets_form
from asked
left join (select match_id, player_id, max(earlier) filter (where back = 1) as last_match_id, avg(runs) as batting_form
           from batting where back <= 5 group by match_id, player_id) using (match_id, player_id)
left join (select match_id, player_id, avg(wickets) as wickets_form
           from bowling where back <= 5 group by match_id, player_id) using (match_id, player_id)
