-- Mails per month and raw sender string, bots and display names included.
SELECT CASE WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN substr(sent_at, 1, 7) ELSE error('invalid sent_at') END AS month, sender, count(*) AS n
FROM mail_messages
GROUP BY ALL
