-- Each day's ten most purchased products.
WITH counts AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, product_id,
           count(*) FILTER (lower(event_type) = 'purchase') AS purchase_count,
           count(*) FILTER (lower(event_type) = 'view') AS view_count
    FROM clickstream
    GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date ORDER BY purchase_count DESC, view_count DESC, product_id
       )::INT AS rank_no,
       product_id, purchase_count, view_count
FROM counts
WHERE purchase_count > 0
QUALIFY rank_no <= 10
