-- The landed customers per age group.
SELECT CASE WHEN age < 30 THEN 1 WHEN age < 45 THEN 2 WHEN age < 60 THEN 3
            WHEN age >= 60 THEN 4 ELSE 5 END AS sort_order,
       CASE WHEN age < 30 THEN '<30' WHEN age < 45 THEN '[30,45)'
            WHEN age < 60 THEN '[45,60)' WHEN age >= 60 THEN '>=60' END AS age_group,
       count(*) AS customer_count
FROM ecommerce_landed
GROUP BY ALL
