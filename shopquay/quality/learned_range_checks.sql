-- Each vendor's 1st and 99th percentiles before the last week, tested on that week.
WITH cells AS (
    SELECT *
    FROM (
        SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count),
               epoch_us(max(pickup_datetime) OVER ()) - epoch_us(pickup_datetime) < 604800000000
                   AS is_recent
        FROM trips
        WHERE pickup_datetime IS NOT NULL
    )
    UNPIVOT (
        x FOR column_name IN (passenger_count, trip_distance, fare_amount, congestion_surcharge)
    )
    WHERE NOT isnan(x)
), series AS (
    SELECT vendor_id, column_name, list(x ORDER BY x) FILTER (NOT is_recent) AS history,
           coalesce(list(x) FILTER (is_recent), []) AS recent
    FROM cells
    GROUP BY ALL
)
SELECT vendor_id, column_name, len(history) AS history_count,
       history[(history_count + 99) // 100] AS min_value,
       history[(99 * history_count + 99) // 100] AS max_value,
       len(recent) AS recent_count,
       len([x FOR x IN recent IF x < min_value OR x > max_value]) AS violation_count,
       violation_count * 10 > recent_count AS drifted
FROM series
WHERE history IS NOT NULL
