-- Minutes at pickup from the pace of all earlier trips to the same cell, whose weight halves every hour.
WITH e AS (SELECT *, CAST(start_lon AS DOUBLE) AS x, CAST(start_lat AS DOUBLE) AS y, CAST(end_lon AS DOUBLE) AS u, CAST(end_lat AS DOUBLE) AS v FROM ride_events),
c AS (SELECT ride_id, is_start, start_time, end_time, x >= -74.3::DOUBLE AND x < -73.7::DOUBLE AND y >= 40.45::DOUBLE AND y < 40.95::DOUBLE AS from_inside,
             CASE WHEN u >= -74.3::DOUBLE AND u < -73.7::DOUBLE AND v >= 40.45::DOUBLE AND v < 40.95::DOUBLE
                  THEN CAST(floor((u + 74.3::DOUBLE) / 0.002::DOUBLE) + 300 * floor((v - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) END AS dest_cell,
             sqrt(((u - x) * 111.195::DOUBLE * cos(radians((y + v) / 2))) ** 2 + ((v - y) * 111.195::DOUBLE) ** 2) AS km, (epoch_ms(end_time) - epoch_ms(start_time)) // 60000 AS minutes FROM e),
s AS (SELECT row_number() OVER () AS i, * FROM c WHERE is_start),
t AS (SELECT * FROM c WHERE NOT is_start AND from_inside AND dest_cell IS NOT NULL AND end_time >= start_time),
p AS (SELECT s.i, sum(t.minutes * w) / nullif(sum(t.km * w), 0) AS pace
      FROM s JOIN t ON t.dest_cell = s.dest_cell AND t.end_time <= s.start_time, LATERAL (SELECT 0.5 ** ((epoch_us(s.start_time) - epoch_us(t.end_time)) / 3600e6) AS w) GROUP BY s.i)
SELECT ride_id, start_time, dest_cell, CASE WHEN from_inside THEN km * pace END AS predicted_minutes FROM s LEFT JOIN p USING (i)
