-- Customers and prospects by age group and occupation, with subtotals.
WITH customers AS (
    SELECT CASE WHEN age < 30 THEN '<30' WHEN age < 45 THEN '[30,45)'
                WHEN age < 60 THEN '[45,60)' WHEN age >= 60 THEN '>=60' END AS age_group,
           lower(occupation) AS occupation, income,
           lower(owns_car) IN ('yes', 'y', 'true', '1') AND trim(phone_number, ' ') <> '' AS fits
    FROM ecommerce
)
SELECT age_group, occupation, count(*) AS customer_count,
       count(*) FILTER (fits AND income >= 300000) AS prospect_count,
       avg(income) AS mean_income
FROM customers
GROUP BY CUBE (age_group, occupation)
HAVING count(*) > 0
