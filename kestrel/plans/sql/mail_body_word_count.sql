-- Occurrences of each lower-cased ASCII word over all mail bodies.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(body), '[^a-z0-9_]+')) AS word FROM mail_messages)
WHERE word <> ''
GROUP BY word
