-- Message ids on two or more rows, with the number of distinct row versions.
SELECT message_id, count(*) AS copies,
       count(DISTINCT (message_id, sent_at, sender, subject, body, reply_to)) AS versions
FROM mail_messages GROUP BY message_id HAVING count(*) >= 2
