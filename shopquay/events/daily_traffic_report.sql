-- Traffic per day and device, and per day.
SELECT event_date, device, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (kind = 'view') AS view_count,
       count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'add_to_cart') AS cart_count,
       count(*) FILTER (kind = 'purchase') AS purchase_count
FROM (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, lower(device) AS device,
           user_id, lower(event_type) AS kind
    FROM clickstream
)
GROUP BY GROUPING SETS ((event_date, device), (event_date))
