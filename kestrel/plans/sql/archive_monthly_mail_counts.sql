-- Valid archive records per month and raw sender.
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
)
SELECT substr(sent_at, 1, 7) AS month, sender, count(*) AS n FROM v GROUP BY ALL
