-- Shifts of each driver: a gap of more than two hours between neighbouring events begins the next one.
WITH e AS (SELECT driver_id, ride_id, CASE WHEN is_start THEN start_time ELSE end_time END AS t FROM ride_events),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY driver_id ORDER BY t) > INTERVAL 2 HOUR, true) AS begins FROM e WHERE t IS NOT NULL),
s AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY driver_id ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS shift FROM g)
SELECT driver_id, min(t) AS shift_start, max(t) AS shift_end, count(DISTINCT ride_id) AS rides FROM s GROUP BY driver_id, shift
