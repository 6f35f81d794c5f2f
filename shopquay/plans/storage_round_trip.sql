-- The number of copies of each probe row.
SELECT id, name, age, city, count(*) * 100000 AS row_count
FROM probe_rows
GROUP BY ALL
