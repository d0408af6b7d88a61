-- Reply graph between sender addresses of valid archive records, bots removed.
WITH r AS (
  SELECT file_name, unnest(string_split(content, '##//##')) AS record FROM mail_archive
), f AS (
  SELECT file_name, string_split(record, '#|#') AS f FROM r
  WHERE NOT regexp_full_match(record, '\s*')
), v AS (
  SELECT file_name, f[1] AS message_id, f[2] AS sent_at, f[3] AS sender, f[4] AS subject,
         f[5] AS body, f[6] AS reply_to
  FROM f
  WHERE len(f) >= 6
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[2], '%Y-%m-%d-%H:%M:%S') IS NOT NULL
),
a AS (SELECT message_id, reply_to, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS addr FROM v),
c AS (SELECT * FROM a WHERE addr IS NULL OR addr NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org'))
SELECT r.addr AS replier, o.addr AS author, count(*) AS n
FROM c r JOIN c o ON r.reply_to = o.message_id GROUP BY ALL
