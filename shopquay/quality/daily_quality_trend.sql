-- Each vendor's trips and bad trips per day, and in the seven days before.
WITH daily AS (
    SELECT vendor_id, make_timestamp(epoch_us(pickup_datetime))::DATE AS day, count(*) AS n,
           count(*) FILTER (passenger_count IS NULL OR congestion_surcharge NOT BETWEEN 0 AND 1000)
               AS bad
    FROM trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT vendor_id, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS pickup_date
    FROM daily
    GROUP BY vendor_id
)
SELECT calendar.vendor_id, pickup_date,
       coalesce(sum(n) FILTER (day = pickup_date), 0)::BIGINT AS row_count,
       coalesce(sum(bad) FILTER (day = pickup_date), 0)::BIGINT AS bad_rows,
       bad_rows / nullif(row_count, 0) AS bad_share,
       coalesce(sum(n) FILTER (day < pickup_date), 0)::BIGINT AS prior_rows,
       sum(bad) FILTER (day < pickup_date) / nullif(prior_rows, 0) AS prior_bad_share
FROM calendar
LEFT JOIN daily
       ON daily.vendor_id IS NOT DISTINCT FROM calendar.vendor_id
      AND day BETWEEN pickup_date - 7 AND pickup_date
GROUP BY calendar.vendor_id, pickup_date
