-- The source customers below the mark that never landed.
SELECT *
FROM ecommerce ANTI JOIN ecommerce_landed USING (id)
WHERE id <= (SELECT max(id) FROM ecommerce_landed)
