-- Words ranked by count (1 + number of words with a larger count), rank <= 100.
WITH c AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word
), r AS (SELECT word, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT word, n, rank FROM r WHERE rank <= 100
