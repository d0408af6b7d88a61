-- Arrivals that missed a window: each hour's watermark is the latest event time of all earlier hours minus 15 seconds.
WITH a AS (SELECT arrival_id, ride_id, is_start, date_trunc('hour', timezone('UTC', arrived_at)) AS h, timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS t,
                  CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon, CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat FROM ride_arrivals),
m AS (SELECT h, max(max(t)) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 SECOND AS mark FROM a GROUP BY h),
w AS (SELECT h, arrival_id, ride_id, is_start, t, mark, CAST(list_sum([CAST(time_bucket(INTERVAL 5 MINUTE, t) + k * INTERVAL 5 MINUTE <= mark AS INTEGER) FOR k IN [1, 2, 3]]) AS INTEGER) AS missed
      FROM a JOIN m USING (h) WHERE lon >= -74.3::DOUBLE AND lon < -73.7::DOUBLE AND lat >= 40.45::DOUBLE AND lat < 40.95::DOUBLE AND t IS NOT NULL)
SELECT h AS batch_start, arrival_id, ride_id, is_start, t AS event_time, mark AS watermark, missed AS missed_windows FROM w WHERE missed > 0
