-- How many of the addresses that first wrote in a month still wrote in later months.
WITH a AS (SELECT CASE WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN substr(sent_at, 1, 7) ELSE error('invalid sent_at') END AS month, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS sender FROM mail_messages),
p AS (SELECT DISTINCT month, coalesce('=' || sender, '') AS sender FROM a WHERE sender IS NULL OR sender NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org')),
f AS (SELECT sender, min(month) AS first_month FROM p GROUP BY sender)
SELECT first_month, CAST(datediff('month', CAST(first_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_later,
       (SELECT count(*) FROM f AS g WHERE g.first_month = f.first_month) AS newcomers, count(*) AS active
FROM p JOIN f USING (sender) GROUP BY first_month, month
