-- The trip suite on each vendor's batch. NaN sorts above every number.
WITH tested AS (
    SELECT vendor_id, 'not_null' AS check_name, 'pickup_datetime' AS column_name,
           pickup_datetime IS NULL AS violated
    FROM trips
    UNION ALL
    SELECT vendor_id, 'not_null', 'passenger_count', passenger_count IS NULL FROM trips
    UNION ALL
    SELECT vendor_id, 'between', 'congestion_surcharge', congestion_surcharge NOT BETWEEN 0 AND 1000
    FROM trips
)
SELECT vendor_id, check_name, column_name, count(*) AS row_count,
       count(*) FILTER (violated) AS violation_count, violation_count = 0 AS passed,
       bool_and(violation_count = 0) OVER (PARTITION BY vendor_id) AS batch_passed
FROM tested
GROUP BY vendor_id, check_name, column_name
