-- Words with at least 0.1 % of all word occurrences, with exact counts.
WITH c AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word
)
SELECT word, n FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
