-- The records on time and late, per hour of event time.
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
SELECT to_timestamp(floor(epoch_us(event_time) / 3600e6) * 3600) AS event_hour,
       count(*) FILTER (delay <= 300000000) AS on_time_records,
       count(*) FILTER (delay > 300000000) AS late_records,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS delay FROM valid)
GROUP BY event_hour
