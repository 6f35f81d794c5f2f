-- Every saved check on its table.
WITH cells AS (
    SELECT 'trips' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'ecommerce', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ecommerce)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'clickstream', * FROM (SELECT COLUMNS(*)::VARCHAR FROM clickstream)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), counted AS (
    SELECT check_id, count(present) AS row_count,
           count(present) FILTER (CASE kind
               WHEN 'not_null' THEN cell IS NULL
               ELSE isnan(number) OR (number < min_value AND NOT isnan(min_value))
                                  OR number > max_value
           END) AS violation_count
    FROM check_suites
    JOIN information_schema.columns USING (table_name, column_name)
    LEFT JOIN (SELECT *, true AS present, TRY_CAST(cell AS DOUBLE) AS number FROM cells)
         USING (table_name, column_name)
    WHERE table_name IN ('trips', 'ecommerce', 'clickstream')
      AND (kind = 'not_null' OR kind = 'between' AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE'))
    GROUP BY check_id
)
SELECT check_id, suite_name, row_count, violation_count,
       CASE WHEN violation_count = 0 THEN 'passed' WHEN violation_count > 0 THEN 'failed'
            ELSE 'error' END AS status,
       bool_and(status = 'passed') OVER (PARTITION BY suite_name) AS suite_passed
FROM check_suites
LEFT JOIN counted USING (check_id)
