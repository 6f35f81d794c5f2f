-- The newest copy of each landed customer.
SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM ecommerce_landed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY loaded_at DESC, name DESC NULLS LAST, age DESC NULLS LAST, occupation DESC NULLS LAST,
             income DESC NULLS LAST, owns_car DESC NULLS LAST, phone_number DESC NULLS LAST
) = 1
