-- Whether the clickstream and the trips pass their suites. NaN sorts above every number.
WITH tested(table_name, row_count, violations) AS (
    SELECT 'clickstream', (SELECT count(*) FROM clickstream), list_value(*COLUMNS(*))
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM clickstream)
    UNION ALL
    SELECT 'trips', count(*),
           [count(*) - count(pickup_datetime), count(*) - count(passenger_count),
            count(*) FILTER (congestion_surcharge NOT BETWEEN 0 AND 1000)]
    FROM trips
)
SELECT table_name, row_count, len([n FOR n IN violations IF n > 0])::INT AS failed_checks,
       list_sum(violations)::BIGINT AS violation_count, failed_checks = 0 AS published,
       CASE WHEN published THEN row_count ELSE 0 END AS landed_rows
FROM tested
