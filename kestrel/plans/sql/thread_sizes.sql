-- Size, depth and first/last send time of every thread (ids on cycles excluded).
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
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
roots AS (
  SELECT l.start AS message_id, l.cur AS root_id, l.depth
  FROM last l LEFT JOIN par p ON p.message_id = l.cur WHERE p.parent IS NULL
),
span AS (SELECT message_id, min(sent_at) AS f, max(sent_at) AS l FROM mail_messages GROUP BY message_id)
SELECT root_id, count(*) AS mails, CAST(max(depth) AS INTEGER) AS max_depth,
       min(f) AS first_sent_at, max(l) AS last_sent_at
FROM roots JOIN span USING (message_id) GROUP BY root_id
