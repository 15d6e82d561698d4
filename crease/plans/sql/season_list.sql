-- Distinct non-null seasons of matches.
select distinct season_year as season from matches where season_year is not null order by season
