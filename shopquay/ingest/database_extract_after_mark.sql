-- Each event with the third of the id range that it lies in.
WITH cuts AS (
    SELECT min(id) + (max(id)::HUGEINT - min(id)) // 3 AS a,
           min(id) + (max(id)::HUGEINT - min(id)) * 2 // 3 AS b
    FROM clickstream
)
SELECT *, CASE WHEN id <= (SELECT a FROM cuts) THEN 1 WHEN id <= (SELECT b FROM cuts) THEN 2
               ELSE 3 END AS extract_no
FROM clickstream
