-- The ids whose landed rows do not mirror the source.
WITH landed AS (
    SELECT id, (name, age, occupation, income, owns_car, phone_number) AS copy
    FROM ecommerce_landed
    WHERE id IS NOT NULL
), source AS (
    SELECT id, (name, age, occupation, income, owns_car, phone_number) AS original FROM ecommerce
)
SELECT id,
       CASE WHEN count(landed.id) = 0 AND id <= (SELECT max(id) FROM landed) THEN 'missed'
            WHEN count(landed.id) = 0 THEN 'pending'
            WHEN count(source.id) = 0 THEN 'deleted'
            WHEN bool_or(copy IS DISTINCT FROM original) THEN 'changed'
            WHEN count(landed.id) > 1 THEN 'repeated' END AS status,
       count(landed.id) AS landed_copies
FROM source
FULL JOIN landed USING (id)
GROUP BY id
HAVING status IS NOT NULL
