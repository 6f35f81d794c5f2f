-- Each trip with the columns that fail the trip suite. NaN sorts above every number.
SELECT * EXCLUDE (failed), CASE failed WHEN '' THEN 'landed' ELSE 'quarantined' END AS status,
       nullif(failed, '') AS failed_columns
FROM (
    SELECT *, concat_ws(
        ',',
        CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
        CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
        CASE WHEN congestion_surcharge NOT BETWEEN 0 AND 1000 THEN 'congestion_surcharge' END
    ) AS failed
    FROM trips
)
