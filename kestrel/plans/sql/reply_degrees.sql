-- Replies sent and received per address over the reply graph.
WITH a AS (SELECT message_id, reply_to, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS addr FROM mail_messages),
c AS (SELECT * FROM a WHERE addr IS NULL OR addr NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org')),
e AS (SELECT r.addr AS replier, o.addr AS author, count(*) AS n FROM c r JOIN c o ON r.reply_to = o.message_id GROUP BY ALL),
u AS (SELECT replier AS address, n AS s, 0 AS r FROM e UNION ALL SELECT author, 0, n FROM e)
SELECT address, CAST(sum(s) AS BIGINT) AS replies_sent, CAST(sum(r) AS BIGINT) AS replies_received
FROM u GROUP BY address
