-- Every event of the snapshot or the topic, with its origin.
WITH records AS (
    SELECT partition_no, msg_offset, received_at, TRY_CAST(payload AS JSON) AS body,
           count(*) AS deliveries
    FROM click_messages
    GROUP BY ALL
), valid AS (
    SELECT partition_no, msg_offset, received_at, TRY_CAST(body ->> 'id' AS BIGINT) AS id,
           TRY_CAST(body ->> 'event_time' AS TIMESTAMPTZ) AS event_time,
           body ->> 'user_id' AS user_id, body ->> 'event_type' AS event_type,
           body ->> 'page_url' AS page_url, body ->> 'referrer' AS referrer,
           body ->> 'device' AS device, body ->> 'browser' AS browser,
           body ->> 'ip' AS ip, body ->> 'product_id' AS product_id
    FROM records
    WHERE json_type(body, 'id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
      AND regexp_matches(body ->> 'event_time', '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$')
      AND event_time IS NOT NULL
      AND json_type(body, ['user_id', 'event_type', 'page_url', 'referrer', 'device', 'browser',
                           'ip', 'product_id']) = repeat(['VARCHAR'], 8)
)
SELECT *, CASE WHEN id IN (SELECT id FROM valid) THEN 'both' ELSE 'snapshot' END AS origin
FROM clickstream
UNION ALL
SELECT * EXCLUDE (partition_no, msg_offset, received_at), 'stream'
FROM valid ANTI JOIN clickstream USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, partition_no, msg_offset) = 1
