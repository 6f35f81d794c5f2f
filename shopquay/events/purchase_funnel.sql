-- The users of each product who reach each stage in order.
WITH events AS (
    SELECT user_id, product_id, lower(event_type) AS kind,
           row_number() OVER (ORDER BY event_time, id) AS place
    FROM clickstream
), viewed AS (
    SELECT user_id, product_id, min(place) AS viewed_at FROM events WHERE kind = 'view' GROUP BY ALL
), clicked AS (
    SELECT user_id, product_id, min(place) AS clicked_at
    FROM events JOIN viewed USING (user_id, product_id)
    WHERE kind = 'click' AND place > viewed_at
    GROUP BY ALL
), carted AS (
    SELECT user_id, product_id, min(place) AS carted_at
    FROM events JOIN clicked USING (user_id, product_id)
    WHERE kind = 'add_to_cart' AND place > clicked_at
    GROUP BY ALL
), purchased AS (
    SELECT user_id, product_id, min(place) AS purchased_at
    FROM events JOIN carted USING (user_id, product_id)
    WHERE kind = 'purchase' AND place > carted_at
    GROUP BY ALL
)
SELECT product_id, count(viewed_at) AS viewed_users, count(clicked_at) AS clicked_users,
       count(carted_at) AS carted_users, count(purchased_at) AS purchased_users
FROM viewed
LEFT JOIN clicked USING (user_id, product_id)
LEFT JOIN carted USING (user_id, product_id)
LEFT JOIN purchased USING (user_id, product_id)
GROUP BY product_id
