-- Every reply with its parent, as sender addresses, bots removed on both sides.
WITH a AS (SELECT message_id, reply_to, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS addr FROM mail_messages),
c AS (SELECT * FROM a WHERE addr IS NULL OR addr NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org'))
SELECT r.message_id AS reply_id, o.message_id AS parent_id, r.addr AS replier, o.addr AS author
FROM c r JOIN c o ON r.reply_to = o.message_id
