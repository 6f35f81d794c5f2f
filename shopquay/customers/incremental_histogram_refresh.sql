-- The age histogram at the end of each week in which rows were loaded.
WITH loaded AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(loaded_at))::DATE)::DATE AS week,
           CASE WHEN age < 30 THEN '<30' WHEN age < 45 THEN '[30,45)'
                WHEN age < 60 THEN '[45,60)' WHEN age >= 60 THEN '>=60' END AS age_group
    FROM ecommerce_landed
)
SELECT week_start, age_group,
       count(*) FILTER (week = week_start) AS added_count,
       count(*) AS customer_count
FROM (SELECT DISTINCT week AS week_start FROM loaded)
JOIN loaded ON week <= week_start
GROUP BY ALL
