-- The size of each vendor's batch.
SELECT vendor_id, count(*) AS row_count
FROM trips
GROUP BY vendor_id
