-- Deliveries, records and resent events per topic partition.
WITH records AS (
    SELECT partition_no, msg_offset, received_at, TRY_CAST(payload AS JSON) AS body,
           count(*) AS deliveries
    FROM click_messages
    GROUP BY ALL
), valid AS (
    SELECT partition_no, msg_offset, received_at, TRY_CAST(body ->> 'id' AS BIGINT) AS id,
           TRY_CAST(body ->> 'event_time' AS TIMESTAMPTZ) AS event_time
    FROM records
    WHERE json_type(body, 'id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
      AND regexp_matches(body ->> 'event_time', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
      AND event_time IS NOT NULL
      AND json_type(body, ['user_id', 'event_type', 'page_url', 'referrer', 'device', 'browser',
                           'ip', 'product_id']) = repeat(['VARCHAR'], 8)
)
SELECT partition_no, sum(deliveries)::BIGINT AS deliveries, count(*) AS record_count,
       count(*) - count(id) AS invalid_records, count(id) - count(DISTINCT id) AS resent_records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM records
LEFT JOIN valid USING (partition_no, msg_offset)
GROUP BY partition_no
