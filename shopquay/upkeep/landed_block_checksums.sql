-- Whether each block of 256 ids holds the same rows in the source and in the landed folder.
WITH sides AS (
    SELECT true AS in_source, id, (id, name, age, occupation, income, owns_car, phone_number) AS r
    FROM ecommerce
    UNION ALL
    SELECT false, id, (id, name, age, occupation, income, owns_car, phone_number)
    FROM ecommerce_landed
    WHERE id IS NOT NULL
)
SELECT id & -256 AS block_start,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS landed_rows,
       list(r ORDER BY r) FILTER (in_source)
           IS NOT DISTINCT FROM list(r ORDER BY r) FILTER (NOT in_source) AS matches
FROM sides
GROUP BY block_start
