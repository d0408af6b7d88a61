-- Word counts per 15-minute window sliding by 5 minutes on received_at.
WITH w AS (
  SELECT epoch_ms(received_at) // 300000 * 300000 - 300000 * k AS start_ms, line
  FROM text_lines, (SELECT unnest([0, 1, 2]) AS k)
), t AS (
  SELECT start_ms, unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM w
)
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 900000) * 1000) AS window_end, word, count(*) AS n
FROM t WHERE word <> ''
GROUP BY start_ms, word
