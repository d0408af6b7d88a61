-- Least-squares line of minutes on distance per destination cell and sector.
WITH f AS (
  SELECT CASE WHEN coalesce(CAST(end_lon AS DOUBLE) >= -74.3::DOUBLE AND CAST(end_lon AS DOUBLE) < -73.7::DOUBLE AND CAST(end_lat AS DOUBLE) >= 40.45::DOUBLE AND CAST(end_lat AS DOUBLE) < 40.95::DOUBLE, false) THEN CAST(floor((CAST(end_lon AS DOUBLE) + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((CAST(end_lat AS DOUBLE) - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END AS cell,
         (CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * 111.195::DOUBLE * cos(radians((CAST(start_lat AS DOUBLE) + CAST(end_lat AS DOUBLE)) / 2.0::DOUBLE)) AS dx,
         (CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)) * 111.195::DOUBLE AS dy,
         (epoch_ms(end_time) - epoch_ms(start_time)) // 60000 AS y
  FROM ride_events WHERE NOT is_start AND end_time IS NOT NULL
), t AS (
  SELECT cell, CAST((CAST(floor(degrees(atan2(dx, dy)) + 360.0::DOUBLE) AS BIGINT) % 360) // 45 AS INTEGER) AS sector,
         CAST(round(sqrt(dx * dx + dy * dy) * 1000.0::DOUBLE) AS BIGINT)::HUGEINT AS x, y::HUGEINT AS y
  FROM f WHERE cell IS NOT NULL AND dx IS NOT NULL AND dy IS NOT NULL
), s AS (
  SELECT cell, sector, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
  FROM t GROUP BY ALL
)
SELECT cell, sector, n, CAST(sx AS DECIMAL(38,0)) AS sum_x, CAST(sy AS DECIMAL(38,0)) AS sum_y,
       CAST(sxx AS DECIMAL(38,0)) AS sum_xx, CAST(sxy AS DECIMAL(38,0)) AS sum_xy,
       CASE WHEN n * sxx - sx * sx <> 0 THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope,
       (CAST(sy AS DOUBLE) - CASE WHEN n * sxx - sx * sx <> 0 THEN CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END * CAST(sx AS DOUBLE)) / n AS intercept
FROM s
