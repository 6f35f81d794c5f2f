-- The holes between landed ids and the source rows in them.
WITH neighbours AS (
    SELECT id AS below, lead(id) OVER (ORDER BY id) AS above
    FROM (SELECT DISTINCT id FROM ecommerce_landed WHERE id IS NOT NULL)
)
SELECT below + 1 AS gap_start, above - 1 AS gap_end, count(id) AS source_rows
FROM (SELECT * FROM neighbours WHERE above::HUGEINT - below > 1)
LEFT JOIN ecommerce ON id > below AND id < above
GROUP BY below, above
