-- The source's not-null and primary key rules on the landed customers.
WITH findings(check_name, column_name, violation_count) AS (
    SELECT 'not_null', * FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(* EXCLUDE (phone_number, loaded_at)))
            FROM ecommerce_landed
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'unique', 'id', count(id)
    FROM (SELECT id FROM ecommerce_landed QUALIFY count(*) OVER (PARTITION BY id) > 1)
)
SELECT check_name, column_name, (SELECT count(*) FROM ecommerce_landed) AS row_count,
       violation_count, violation_count = 0 AS passed
FROM findings
