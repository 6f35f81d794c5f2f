-- What each dataset's next run would load.
WITH marks AS (
    SELECT dataset,
           trim(regexp_extract(coalesce(mark_text, ''), '^[^\r\n]*'), ' ' || chr(9)) AS line,
           CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END
               AS mark,
           line <> '' AND mark IS NULL AS unreadable
    FROM load_marks
)
SELECT dataset,
       CASE WHEN count(id) = 0 THEN 'skipped' WHEN mark IS NULL THEN 'full'
            ELSE 'delta' END AS mode,
       mark, count(id) AS row_count, coalesce(max(id), mark) AS next_mark
FROM marks
LEFT JOIN ecommerce ON mark IS NULL OR id > mark
WHERE NOT unreadable
GROUP BY dataset, mark
UNION ALL
SELECT dataset, 'error', NULL, NULL, NULL FROM marks WHERE unreadable
