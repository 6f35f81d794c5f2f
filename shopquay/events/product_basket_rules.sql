-- Ordered pairs of products that share at least two baskets.
WITH items AS (
    SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS day, product_id
    FROM clickstream
    WHERE lower(event_type) IN ('add_to_cart', 'purchase')
      AND product_id <> '' AND user_id NOT IN ('', 'U100')
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM items
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS basket_count,
       count(*) / a.baskets AS confidence,
       count(*) / a.baskets * (SELECT count(DISTINCT (user_id, day)) FROM items) / b.baskets AS lift
FROM counted a
JOIN counted b ON a.user_id = b.user_id AND a.day = b.day AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
