-- Direction, sector, distance and whole minutes of every finished trip.
WITH e AS (
  SELECT ride_id, start_time, end_time,
         (CAST(end_lon AS DOUBLE) - CAST(start_lon AS DOUBLE)) * 111.195::DOUBLE * cos(radians((CAST(start_lat AS DOUBLE) + CAST(end_lat AS DOUBLE)) / 2.0::DOUBLE)) AS dx,
         (CAST(end_lat AS DOUBLE) - CAST(start_lat AS DOUBLE)) * 111.195::DOUBLE AS dy
  FROM ride_events
  WHERE NOT is_start AND end_time IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL
    AND end_lon IS NOT NULL AND end_lat IS NOT NULL
), d AS (SELECT *, CAST(CAST(floor(degrees(atan2(dx, dy)) + 360.0::DOUBLE) AS BIGINT) % 360 AS INTEGER) AS direction FROM e)
SELECT ride_id, direction, CAST(direction // 45 AS INTEGER) AS sector, sqrt(dx * dx + dy * dy) AS distance_km,
       CAST(round(sqrt(dx * dx + dy * dy) * 1000.0::DOUBLE) AS BIGINT) AS distance_m,
       (epoch_ms(end_time) - epoch_ms(start_time)) // 60000 AS minutes
FROM d
