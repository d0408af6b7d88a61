-- Online travel-time predictions replayed over the whole table, one row per pickup.
WITH f AS (
  SELECT *, CASE WHEN coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(end_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END AS cell,
         CAST((CAST(floor(degrees(atan2(((CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * 111.195::DOUBLE * cos(radians((CAST(start_lat AS DOUBLE) + CAST(end_lat AS DOUBLE)) / 2.0::DOUBLE))), ((CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)) * 111.195::DOUBLE))) + 360.0::DOUBLE) AS BIGINT) % 360) // 45 AS INTEGER) AS sector,
         CAST(round(sqrt(((CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * 111.195::DOUBLE * cos(radians((CAST(start_lat AS DOUBLE) + CAST(end_lat AS DOUBLE)) / 2.0::DOUBLE))) * ((CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * 111.195::DOUBLE * cos(radians((CAST(start_lat AS DOUBLE) + CAST(end_lat AS DOUBLE)) / 2.0::DOUBLE))) + ((CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)) * 111.195::DOUBLE) * ((CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)) * 111.195::DOUBLE)) * 1000.0::DOUBLE) AS BIGINT) AS x,
         (epoch_ms(end_time) - epoch_ms(start_time)) // 60000 AS y,
         epoch_ms(CASE WHEN is_start THEN start_time ELSE end_time END) AS t_ms
  FROM ride_events
), k AS (
  SELECT *, NOT is_start AND cell IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AS learns
  FROM f WHERE cell IS NOT NULL AND sector IS NOT NULL AND t_ms IS NOT NULL
), s AS (
  SELECT *,
    coalesce(sum(CASE WHEN learns THEN 1 ELSE 0 END::HUGEINT) OVER w, 0) AS n,
    coalesce(sum(CASE WHEN learns THEN x ELSE 0 END::HUGEINT) OVER w, 0) AS sx,
    coalesce(sum(CASE WHEN learns THEN y ELSE 0 END::HUGEINT) OVER w, 0) AS sy,
    coalesce(sum(CASE WHEN learns THEN x::HUGEINT * x ELSE 0 END) OVER w, 0) AS sxx,
    coalesce(sum(CASE WHEN learns THEN x::HUGEINT * y ELSE 0 END) OVER w, 0) AS sxy
  FROM k
  WINDOW w AS (PARTITION BY cell, sector ORDER BY t_ms, is_start, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), q AS (
  SELECT *, n * sxx - sx * sx AS d, sy * (n * sxx - sx * sx) + (n * sxy - sx * sy) * (n * x - sx) AS num FROM s WHERE is_start
), pred AS (
  SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, CASE WHEN d <> 0 THEN CAST(sign(num) * sign(n * d) * (abs(num) // abs(n * d)) AS BIGINT) END AS predicted_minutes FROM q
  UNION ALL
  SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, CAST(NULL AS BIGINT) FROM f WHERE is_start AND (cell IS NULL OR sector IS NULL OR t_ms IS NULL)
)
SELECT ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id, predicted_minutes
FROM pred
