-- From single cells up, a square is a place if it holds 0.1 % of all events that no smaller place has; the last square takes the rest.
WITH RECURSIVE e AS (SELECT CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon, CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat FROM ride_events),
c AS (SELECT CAST(floor((lon + 74.3::DOUBLE) / 0.002::DOUBLE) AS INTEGER) AS x, CAST(floor((lat - 40.45::DOUBLE) / 0.002::DOUBLE) AS INTEGER) AS y, count(*) AS n
      FROM e WHERE lon >= -74.3::DOUBLE AND lon < -73.7::DOUBLE AND lat >= 40.45::DOUBLE AND lat < 40.95::DOUBLE GROUP BY ALL),
q(level, x, y, n, free) AS (
  SELECT 0, x, y, n, n * 1000 < (SELECT sum(n) FROM c) FROM c
  UNION ALL
  SELECT level + 1, x // 2, y // 2, n, level < 8 AND n * 1000 < (SELECT sum(n) FROM c) FROM (SELECT DISTINCT level, x // 2 * 2 AS x, y // 2 * 2 AS y, CAST(sum(n) OVER (PARTITION BY level, x // 2, y // 2) AS BIGINT) AS n FROM q WHERE free))
SELECT level, x AS square_col, y AS square_row, n FROM q WHERE NOT free
