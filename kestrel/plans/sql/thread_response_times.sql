-- Opened threads per month, those answered by another address, and the median wait.
WITH a AS (SELECT DISTINCT *, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS addr,
                  strptime(sent_at, '%Y-%m-%d-%H:%M:%S') AS t FROM mail_messages),
c AS (SELECT * FROM a WHERE addr IS NULL OR addr NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org')),
o AS (SELECT row_number() OVER () AS i, * FROM c WHERE reply_to IS NULL OR reply_to IN ('', 'null')),
w AS (SELECT o.i, any_value(strftime(o.t, '%Y-%m')) AS month, CAST(floor((epoch(min(r.t)) - epoch(any_value(o.t))) / 60) AS BIGINT) AS wait
      FROM o LEFT JOIN c r ON r.reply_to = o.message_id AND r.addr IS DISTINCT FROM o.addr AND r.t >= o.t GROUP BY o.i)
SELECT month, count(*) AS openers, count(wait) AS answered, CAST(quantile_disc(wait, 0.5) AS BIGINT) AS median_minutes FROM w GROUP BY month
