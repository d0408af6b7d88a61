-- Hours in which a cell had far more events of a kind than its part of that hour of the day explains.
WITH e AS (SELECT is_start, timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS t,
                  CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon, CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat FROM ride_events),
n AS (SELECT is_start, CAST(floor((lon + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((lat - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) AS cell, date_trunc('hour', t) AS hour_start, count(*) AS n
      FROM e WHERE t IS NOT NULL AND lon >= -74.3::DOUBLE AND lon < -73.7::DOUBLE AND lat >= 40.45::DOUBLE AND lat < 40.95::DOUBLE GROUP BY ALL),
x AS (SELECT is_start, cell, hour_start, n, CAST(sum(n) OVER (PARTITION BY is_start, cell, hour(hour_start)) AS DOUBLE) * CAST(sum(n) OVER (PARTITION BY is_start, hour_start) AS DOUBLE)
             / CAST(sum(n) OVER (PARTITION BY is_start, hour(hour_start)) AS DOUBLE) AS expected FROM n)
SELECT is_start, cell, hour_start, n, expected, (n - expected) / sqrt(expected) AS excess FROM x WHERE n > 30 AND (n - expected) / sqrt(expected) > 5
