-- Pickups and drop-offs per grid cell and UTC hour.
WITH e AS (SELECT is_start, timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS t,
                  CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
                  CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat FROM ride_events)
SELECT CAST(floor((lon + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((lat - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) AS cell,
       date_trunc('hour', t) AS hour_start, count(*) FILTER (is_start) AS pickups, count(*) FILTER (NOT is_start) AS dropoffs
FROM e WHERE t IS NOT NULL AND lon >= -74.3::DOUBLE AND lon < -73.7::DOUBLE AND lat >= 40.45::DOUBLE AND lat < 40.95::DOUBLE
GROUP BY ALL
