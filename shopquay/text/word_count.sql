-- The occurrences of each word.
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\r\n]+')) AS word FROM documents)
GROUP BY word
