-- Mails replying to a message id that no row has.
SELECT message_id, sender, reply_to FROM mail_messages m
WHERE reply_to IS NOT NULL AND reply_to <> '' AND reply_to <> 'null'
  AND NOT EXISTS (SELECT 1 FROM mail_messages o WHERE o.message_id = m.reply_to)
