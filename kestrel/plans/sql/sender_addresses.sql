-- Address and bot flag of every distinct non-null raw sender.
WITH s AS (SELECT DISTINCT sender FROM mail_messages WHERE sender IS NOT NULL),
a AS (SELECT sender, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS address FROM s)
SELECT sender, address, coalesce(address IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org'), false) AS is_bot FROM a
