-- The landed customers in the campaign segment.
SELECT id, name, age, occupation, income, owns_car, phone_number
FROM ecommerce_landed
WHERE lower(occupation) = 'businessman' AND income >= 300000
  AND lower(owns_car) IN ('yes', 'y', 'true', '1') AND trim(phone_number, ' ') <> ''
