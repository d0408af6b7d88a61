-- Empty runs of cabs from a drop-off to the next pickup, per cell where they begin.
WITH d AS (SELECT DISTINCT ride_id, is_start, taxi_id, CASE WHEN is_start THEN start_time ELSE end_time END AS t,
                  CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS x, CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS y FROM ride_events),
c AS (SELECT *, CASE WHEN x >= -74.3::DOUBLE AND x < -73.7::DOUBLE AND y >= 40.45::DOUBLE AND y < 40.95::DOUBLE
                     THEN CAST(floor((x + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((y - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END AS cell FROM d WHERE t IS NOT NULL),
n AS (SELECT *, lead(is_start) OVER o AS next_start, lead(ride_id) OVER o AS next_ride, lead(t) OVER o AS next_t, lead(cell) OVER o AS next_cell, lead(x) OVER o AS u, lead(y) OVER o AS v
      FROM c WINDOW o AS (PARTITION BY taxi_id ORDER BY t, is_start, ride_id)),
r AS (SELECT cell, epoch_us(next_t) - epoch_us(t) AS gap, (u - x) * 111.195::DOUBLE * cos(radians((y + v) / 2.0::DOUBLE)) AS dx, (v - y) * 111.195::DOUBLE AS dy
      FROM n WHERE NOT is_start AND next_start AND next_ride <> ride_id AND cell IS NOT NULL AND next_cell IS NOT NULL AND next_t - t <= INTERVAL 2 HOUR)
SELECT cell, count(*) AS runs, avg(gap) / 60000000 AS mean_wait_minutes, avg(sqrt(dx * dx + dy * dy)) AS mean_empty_km FROM r GROUP BY cell
