-- The events of known type, each once.
SELECT min(id) AS id, event_time, user_id, event_type, page_url, referrer, device, browser, ip,
       product_id, count(*) AS copies
FROM (
    SELECT * REPLACE (trim(lower(event_type), ' ') AS event_type,
                      trim(lower(device), ' ') AS device)
    FROM clickstream
)
WHERE event_type IN ('view', 'click', 'add_to_cart', 'purchase')
GROUP BY ALL
