-- What each of the segment's conditions lets through.
WITH tested AS (
    SELECT [(lower(occupation) = 'businessman') IS TRUE,
            (income >= 300000) IS TRUE,
            (lower(owns_car) IN ('yes', 'y', 'true', '1')) IS TRUE,
            phone_number IS NOT NULL,
            (trim(phone_number, ' ') <> '') IS TRUE]::INT[] AS met
    FROM ecommerce_landed
)
SELECT n::INT AS condition_no,
       count(*) FILTER (met[n] = 1) AS passing_rows,
       count(*) FILTER (list_sum(met[1:n]) = n) AS remaining_rows,
       count(*) FILTER (met[n] = 0 AND list_sum(met) = 4) AS blocked_rows
FROM range(1, 6) AS conditions(n)
LEFT JOIN tested ON true
GROUP BY n
