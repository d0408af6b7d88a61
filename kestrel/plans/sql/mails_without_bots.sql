-- Mail rows with senders reduced to addresses, bot mails removed.
WITH a AS (SELECT message_id, sent_at, CASE WHEN sender IS NULL THEN NULL WHEN strpos(sender, '<') = 0 THEN '' ELSE regexp_replace(string_split(sender, '<')[-1], '>[^>]*$', '') END AS sender, subject, body, reply_to FROM mail_messages)
SELECT * FROM a WHERE sender IS NULL OR sender NOT IN ('issues-bot@tracker.example.org', 'commit-bot@scm.example.org')
