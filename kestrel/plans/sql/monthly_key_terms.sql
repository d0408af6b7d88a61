-- The 20 words that most set each month's mails apart from all mails.
WITH a AS (SELECT CASE WHEN regexp_full_match(sent_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(sent_at, '%Y-%m-%d-%H:%M:%S') IS NOT NULL THEN substr(sent_at, 1, 7) ELSE error('invalid sent_at') END AS month, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS sender, body FROM mail_messages),
p AS (SELECT row_number() OVER () AS mail, month, body FROM a WHERE sender IS NULL OR sender NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org')),
w AS (SELECT DISTINCT mail, month, unnest(regexp_split_to_array(lower(body), '[^a-z0-9_]+')) AS word FROM p),
c AS (SELECT month, word, count(*) AS m, sum(count(*)) OVER (PARTITION BY word) AS a FROM w WHERE word <> '' GROUP BY month, word),
e AS (SELECT c.*, (SELECT count(*) FROM p WHERE p.month = c.month) * CAST(a AS DOUBLE) / (SELECT count(*) FROM p) AS e FROM c),
s AS (SELECT month, word, m, m * ln(m / e) - m + e AS score FROM e WHERE m > e)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY score DESC, word) AS INTEGER) AS rank, word, m AS mails, score FROM s QUALIFY rank <= 20
