-- The dashboard's three panels.
WITH segment AS (
    SELECT *
    FROM ecommerce
    WHERE lower(occupation) = 'businessman' AND income >= 300000
      AND lower(owns_car) IN ('yes', 'y', 'true', '1') AND trim(phone_number, ' ') <> ''
)
SELECT 'histogram' AS panel,
       CASE WHEN age < 30 THEN 1 WHEN age < 45 THEN 2 WHEN age < 60 THEN 3 ELSE 4 END AS row_no,
       CASE WHEN age < 30 THEN '<30' WHEN age < 45 THEN '[30,45)'
            WHEN age < 60 THEN '[45,60)' WHEN age >= 60 THEN '>=60' END AS age_group,
       count(*) AS customer_count
FROM ecommerce
GROUP BY ALL
UNION ALL BY NAME
SELECT 'count' AS panel, 1 AS row_no, count(*) AS customer_count FROM segment
UNION ALL BY NAME
SELECT 'preview' AS panel, row_number() OVER (ORDER BY id)::INT AS row_no, *
FROM segment
QUALIFY row_no <= 20
