-- Names held by more than one player id.
select player_name, count(distinct player_id) as player_count, list_sort(list(distinct player_id)) as player_ids
from players group by player_name having count(distinct player_id) >= 2
