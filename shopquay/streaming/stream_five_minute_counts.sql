-- Events per five minutes and type.
SELECT to_timestamp(floor(epoch_us(event_time) / 300e6) * 300) AS window_start,
       lower(event_type) AS event_type, count(*) AS event_count
FROM clickstream
GROUP BY ALL
