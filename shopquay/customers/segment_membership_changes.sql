-- The changes that moved a customer into or out of the segment.
WITH states AS (
    SELECT id, change_id, changed_at,
           (op IS DISTINCT FROM 'delete'
            AND lower(occupation) = 'businessman' AND income >= 300000
            AND lower(owns_car) IN ('yes', 'y', 'true', '1') AND trim(phone_number, ' ') <> ''
           ) IS TRUE AS is_member
    FROM (SELECT DISTINCT * FROM ecommerce_changes UNION ALL BY NAME SELECT * FROM ecommerce)
)
SELECT change_id, id, changed_at, CASE WHEN is_member THEN 'entered' ELSE 'left' END AS movement
FROM states
QUALIFY change_id IS NOT NULL
    AND is_member <> lag(is_member, 1, false) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
