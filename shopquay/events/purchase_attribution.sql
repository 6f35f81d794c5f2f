-- The last touch within a week before each purchase.
WITH touches AS (
    SELECT id, user_id, event_time,
           regexp_extract(referrer, '^/(promo|search|category)', 1) AS channel
    FROM clickstream
    WHERE channel <> ''
)
SELECT bought.id, bought.user_id, bought.product_id, touches.id AS touch_id,
       coalesce(touches.channel, 'direct') AS channel
FROM (SELECT * FROM clickstream WHERE lower(event_type) = 'purchase') AS bought
LEFT JOIN touches
       ON touches.user_id = bought.user_id
      AND (touches.event_time, touches.id) <= (bought.event_time, bought.id)
      AND epoch_us(bought.event_time) - epoch_us(touches.event_time) <= 604800000000
QUALIFY row_number() OVER (
    PARTITION BY bought.id ORDER BY touches.event_time DESC, touches.id DESC
) = 1
