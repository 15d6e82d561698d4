-- Win-loss record between every pair of teams that met.
with m as (select distinct * from matches)
select least(team1, team2) as team_a, greatest(team1, team2) as team_b, count(*) as matches,
       count(*) filter (where match_winner = least(team1, team2)) as team_a_wins,
       count(*) filter (where match_winner = greatest(team1, team2)) as team_b_wins,
       count(*) filter (where match_winner is null) as no_results
from m group by 1, 2
