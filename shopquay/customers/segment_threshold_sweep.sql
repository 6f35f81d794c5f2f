-- The segment's size for each occupation and income threshold.
WITH customers AS (
    SELECT lower(occupation) AS occupation, income,
           lower(owns_car) IN ('yes', 'y', 'true', '1') AND trim(phone_number, ' ') <> '' AS fits,
           unnest(range(50000, 500001, 50000))::INT AS min_income
    FROM ecommerce
)
SELECT occupation, min_income,
       count(*) FILTER (fits AND income >= min_income) AS segment_size,
       segment_size / count(*) AS segment_share
FROM customers
GROUP BY occupation, min_income
