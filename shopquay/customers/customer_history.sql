-- Every state of every customer, between the changes that began and ended it.
SELECT id, name, age, occupation, income, owns_car, phone_number, change_id AS from_change_id,
       lead(change_id) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST) AS to_change_id
FROM (SELECT DISTINCT * FROM ecommerce_changes UNION ALL BY NAME SELECT * FROM ecommerce)
QUALIFY op IS DISTINCT FROM 'delete'
