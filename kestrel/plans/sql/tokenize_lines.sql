-- One row per token: line id, 0-based position within the line, word.
WITH w AS (
  SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines
)
SELECT line_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word
FROM w
