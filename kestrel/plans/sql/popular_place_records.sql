-- Popular places with the window end as UTC wall-clock time and epoch seconds.
WITH e AS (
  SELECT is_start, epoch_ms(CASE WHEN is_start THEN start_time ELSE end_time END) AS t, CASE WHEN is_start THEN CASE WHEN coalesce(CAST(start_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(start_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(start_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(start_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(start_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(start_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END ELSE CASE WHEN coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(end_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END END AS cell FROM ride_events
), w AS (
  SELECT is_start, cell, t // 300000 * 300000 + 300000 * k AS window_end_ms
  FROM e, (SELECT unnest([1, 2, 3]) AS k) WHERE t IS NOT NULL AND cell IS NOT NULL
), counts AS (
  SELECT is_start, cell, window_end_ms, count(*) AS n FROM w GROUP BY ALL
), places AS (
  SELECT CAST(-74.3::DOUBLE + (cell % 300 + 0.5::DOUBLE) * 0.002::DOUBLE AS FLOAT) AS lon, CAST(40.45::DOUBLE + (cell // 300 + 0.5::DOUBLE) * 0.002::DOUBLE AS FLOAT) AS lat, window_end_ms, is_start, n FROM counts WHERE n > 30
)
SELECT lon AS longitude, lat AS latitude, is_start, make_timestamp(window_end_ms * 1000) AS process_time,
       window_end_ms // 1000 AS process_s, n
FROM places
