-- The age histogram after all changes.
WITH last_changes AS (
    SELECT * FROM ecommerce_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT CASE WHEN age < 30 THEN '<30' WHEN age < 45 THEN '[30,45)'
            WHEN age < 60 THEN '[45,60)' WHEN age >= 60 THEN '>=60' END AS age_group,
       count(*) AS customer_count
FROM (
    SELECT age FROM last_changes WHERE op <> 'delete'
    UNION ALL
    SELECT age FROM ecommerce ANTI JOIN last_changes USING (id)
)
GROUP BY ALL
