-- Every customer after all changes, deleted ones as tombstones.
WITH last_changes AS (
    SELECT * FROM ecommerce_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT id, name, age, occupation, income, owns_car, phone_number,
       change_id AS last_change_id, false AS is_deleted
FROM last_changes
WHERE op <> 'delete'
UNION ALL BY NAME
SELECT id, change_id AS last_change_id, true AS is_deleted FROM last_changes WHERE op = 'delete'
UNION ALL BY NAME
SELECT *, false AS is_deleted FROM ecommerce ANTI JOIN last_changes USING (id)
