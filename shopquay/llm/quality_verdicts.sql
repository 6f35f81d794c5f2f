-- Each document's word, symbol and repeat counts, and whether it keeps all the prose rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place + 7 <= size
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
         range(8) AS shifts(shift)
    GROUP BY doc_id
), duplicates AS (
    SELECT doc_id, sum(copies)::BIGINT AS extra_lines, sum(copies * strlen(line)) AS extra_bytes
    FROM (
        SELECT doc_id, line, count(*) - 1 AS copies
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        GROUP BY doc_id, line
    )
    GROUP BY doc_id
), usage AS (
    SELECT doc_id, max(uses) AS commonest, sum(uses * length(word))::BIGINT AS chars,
           sum(uses) FILTER (regexp_matches(word, '[A-Za-z\x{C0}-\x{1FFF}\x{3040}-\x{10FFFF}]')) AS lettered
    FROM (SELECT doc_id, word, count(*) AS uses FROM placed GROUP BY doc_id, word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(extra_lines, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
       AND extra_bytes / strlen(replace(body, chr(10), '')) <= 0.3
       AND commonest / n_words <= 0.3
       AND word_chars / n_words BETWEEN 2 AND 12
       AND n_symbols / n_words <= 0.1
       AND len(regexp_extract_all(body, '[A-Z]')) <= len(regexp_extract_all(body, '[a-z]'))
       AND coalesce(lettered, 0) / n_words >= 0.7 AS kept
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN duplicates USING (doc_id)
LEFT JOIN usage USING (doc_id)
