-- The decided cart additions without a purchase within an hour.
SELECT id, user_id, product_id, event_time
FROM clickstream AS added
WHERE lower(event_type) = 'add_to_cart'
  AND epoch_us(event_time) + 3600000000 < (SELECT epoch_us(max(event_time)) FROM clickstream)
  AND NOT EXISTS (
      SELECT 1
      FROM clickstream AS bought
      WHERE lower(bought.event_type) = 'purchase'
        AND bought.user_id = added.user_id AND bought.product_id = added.product_id
        AND epoch_us(bought.event_time) - epoch_us(added.event_time) BETWEEN 0 AND 3600000000
  )
