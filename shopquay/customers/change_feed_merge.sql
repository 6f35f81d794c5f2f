-- The customers that exist after all changes.
WITH last_changes AS (
    SELECT * FROM ecommerce_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT id, name, age, occupation, income, owns_car, phone_number, change_id AS last_change_id
FROM last_changes
WHERE op <> 'delete'
UNION ALL
SELECT id, name, age, occupation, income, owns_car, phone_number, NULL
FROM ecommerce ANTI JOIN last_changes USING (id)
