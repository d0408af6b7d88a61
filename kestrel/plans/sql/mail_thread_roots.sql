-- Root and depth of every message id by walking parent links; null on a cycle.
WITH RECURSIVE ids AS (SELECT DISTINCT message_id FROM mail_messages),
par AS (
  SELECT m.message_id, min(m.reply_to) AS parent
  FROM mail_messages m JOIN ids i ON m.reply_to = i.message_id
  WHERE m.reply_to <> m.message_id GROUP BY m.message_id
),
walk(start, cur, depth, path) AS (
  SELECT message_id, message_id, 0, [message_id] FROM ids
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent)
  FROM walk w JOIN par p ON p.message_id = w.cur
  WHERE NOT list_contains(w.path, p.parent)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS message_id,
       CASE WHEN p.parent IS NULL THEN l.cur END AS root_id,
       CAST(CASE WHEN p.parent IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last l LEFT JOIN par p ON p.message_id = l.cur
