-- Player-of-the-match awards per name.
with m as (select distinct * from matches)
select manofmach as player_name, count(*) as awards from m where manofmach is not null group by manofmach
