-- A profile of each customer column.
WITH profiles(
    column_name, row_count, null_count, distinct_count, min_value, max_value,
    blank_count, max_length
) AS (
    SELECT 'id', count(*), count(*) - count(id), count(DISTINCT id),
           min(id), max(id), NULL, NULL
    FROM ecommerce_landed
    UNION ALL
    SELECT 'name', count(*), count(*) - count(name), count(DISTINCT name),
           NULL, NULL, count(*) FILTER (trim(name, ' ') = ''), max(length(name))::INT
    FROM ecommerce_landed
    UNION ALL
    SELECT 'age', count(*), count(*) - count(age), count(DISTINCT age),
           min(age), max(age), NULL, NULL
    FROM ecommerce_landed
    UNION ALL
    SELECT 'occupation', count(*), count(*) - count(occupation), count(DISTINCT occupation),
           NULL, NULL, count(*) FILTER (trim(occupation, ' ') = ''), max(length(occupation))::INT
    FROM ecommerce_landed
    UNION ALL
    SELECT 'income', count(*), count(*) - count(income), count(DISTINCT income),
           min(income), max(income), NULL, NULL
    FROM ecommerce_landed
    UNION ALL
    SELECT 'owns_car', count(*), count(*) - count(owns_car), count(DISTINCT owns_car),
           NULL, NULL, count(*) FILTER (trim(owns_car, ' ') = ''), max(length(owns_car))::INT
    FROM ecommerce_landed
    UNION ALL
    SELECT 'phone_number', count(*), count(*) - count(phone_number), count(DISTINCT phone_number),
           NULL, NULL, count(*) FILTER (trim(phone_number, ' ') = ''),
           max(length(phone_number))::INT
    FROM ecommerce_landed
)
SELECT * FROM profiles
