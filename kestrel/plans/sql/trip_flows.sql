-- Finished trips and their mean minutes from each grid cell to each other.
WITH e AS (SELECT CAST(start_lon AS DOUBLE) AS x, CAST(start_lat AS DOUBLE) AS y, CAST(end_lon AS DOUBLE) AS u, CAST(end_lat AS DOUBLE) AS v,
                  (epoch_ms(end_time) - epoch_ms(start_time)) // 60000 AS minutes FROM ride_events WHERE NOT is_start AND end_time IS NOT NULL)
SELECT CAST(floor((x + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((y - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) AS from_cell,
       CAST(floor((u + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((v - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) AS to_cell, count(*) AS trips, avg(minutes) AS mean_minutes
FROM e WHERE x >= -74.3::DOUBLE AND x < -73.7::DOUBLE AND y >= 40.45::DOUBLE AND y < 40.95::DOUBLE AND u >= -74.3::DOUBLE AND u < -73.7::DOUBLE AND v >= 40.45::DOUBLE AND v < 40.95::DOUBLE
GROUP BY ALL
