-- The trips of the vendors without any violation. NaN sorts above every number.
SELECT *
FROM trips
QUALIFY NOT bool_or(
    pickup_datetime IS NULL OR passenger_count IS NULL
    OR coalesce(congestion_surcharge NOT BETWEEN 0 AND 1000, false)
) OVER (PARTITION BY vendor_id)
