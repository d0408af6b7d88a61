-- Events that lag behind the largest event time before them by more than each delay.
WITH e AS (SELECT arrived_at, arrival_id, epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS t FROM ride_arrivals),
l AS (SELECT greatest(coalesce(max(t) OVER (ORDER BY arrived_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS lag FROM e WHERE t IS NOT NULL),
d AS (SELECT unnest([0, 15, 60, 300, 900, 3600, 21600, 86400]) AS delay_seconds)
SELECT delay_seconds, count(lag) FILTER (lag > delay_seconds * 1000000::BIGINT) AS late_events,
       count(lag) FILTER (lag > delay_seconds * 1000000::BIGINT) / nullif(count(lag), 0) AS late_share
FROM d LEFT JOIN l ON true GROUP BY delay_seconds
