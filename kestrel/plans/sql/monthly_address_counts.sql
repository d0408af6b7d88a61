-- Mails per month and sender address, bots removed.
WITH a AS (SELECT CASE WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN substr(sent_at, 1, 7) ELSE error('invalid sent_at') END AS month, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS sender FROM mail_messages)
SELECT month, sender, count(*) AS n FROM a
WHERE sender IS NULL OR sender NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org')
GROUP BY ALL
