-- One row per match.
select distinct * from matches
