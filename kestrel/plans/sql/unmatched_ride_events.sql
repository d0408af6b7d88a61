-- Rides with only a start or only an end event.
SELECT ride_id, bool_or(is_start) AS has_start, bool_or(NOT is_start) AS has_end
FROM ride_events GROUP BY ride_id HAVING bool_or(is_start) <> bool_or(NOT is_start)
