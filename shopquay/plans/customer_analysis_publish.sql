-- The segment's size and the histogram under the names of their outputs.
SELECT unnest(['b_age_groups', 'b_age_groups_csv']) AS output_name, *
FROM (
    SELECT CASE WHEN age < 30 THEN '<30' WHEN age < 45 THEN '[30,45)'
                WHEN age < 60 THEN '[45,60)' WHEN age >= 60 THEN '>=60' END AS age_group,
           count(*) AS customer_count
    FROM ecommerce_landed
    GROUP BY ALL
)
UNION ALL
SELECT 'a_businessman_300k_car_phone', NULL, count(*)
FROM ecommerce_landed
WHERE lower(occupation) = 'businessman' AND income >= 300000
  AND lower(owns_car) IN ('yes', 'y', 'true', '1') AND trim(phone_number, ' ') <> ''
