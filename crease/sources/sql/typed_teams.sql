-- Teams as declared.
select team_id, team_name from teams
