-- Replies per month of the reply, replier and author, bots removed on both sides.
WITH a AS (SELECT message_id, reply_to, CASE WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN substr(sent_at, 1, 7) ELSE error('invalid sent_at') END AS month, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS addr FROM mail_messages),
c AS (SELECT * FROM a WHERE addr IS NULL OR addr NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org'))
SELECT r.month, r.addr AS replier, o.addr AS author, count(*) AS n
FROM c r JOIN c o ON r.reply_to = o.message_id
GROUP BY ALL
