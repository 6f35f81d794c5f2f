-- Each load of the landed folder next to the one before it.
SELECT loaded_at, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
       (epoch_us(loaded_at) - lag(epoch_us(loaded_at)) OVER loads) // 1000000 AS idle_seconds,
       (min(id) <= lag(max(id)) OVER loads) IS TRUE AS "overlaps"
FROM ecommerce_landed
GROUP BY loaded_at
WINDOW loads AS (ORDER BY loaded_at)
