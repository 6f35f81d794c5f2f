-- The words of all well-encoded searches.
WITH searches AS (
    SELECT user_id,
           [piece[3:] FOR piece IN string_split(split_part(page_url[9:], '#', 1), '&')
                      IF starts_with(piece, 'q=')][1] AS encoded
    FROM clickstream
    WHERE starts_with(page_url, '/search?')
), words AS (
    SELECT user_id,
           unnest(regexp_extract_all(
               lower(try(url_decode(replace(encoded, '+', ' ')))), '[^ \t\r\n]+'
           )) AS word
    FROM searches
    WHERE NOT contains(regexp_replace(encoded, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
)
SELECT word, count(*) AS n, count(DISTINCT user_id) AS user_count
FROM words
GROUP BY word
