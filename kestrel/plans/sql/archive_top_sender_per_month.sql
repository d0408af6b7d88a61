-- Top non-bot sender address per month of valid archive records, ties kept.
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
a AS (SELECT substr(sent_at, 1, 7) AS month, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS sender FROM v),
c AS (SELECT month, sender, count(*) AS n FROM a WHERE sender IS NULL OR sender NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org') GROUP BY ALL),
m AS (SELECT month, max(n) AS max_count FROM c GROUP BY month)
SELECT c.month, c.sender, m.max_count FROM c JOIN m ON c.month = m.month AND c.n = m.max_count
ORDER BY c.month
