-- Each user's visits.
WITH flagged AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER visit AS silence,
           silence IS NULL OR silence > 1800000000 AS starts
    FROM clickstream
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_time, id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_time, id) AS session_no
    FROM flagged
)
SELECT user_id, session_no::BIGINT AS session_no,
       min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
       count(*) FILTER (lower(event_type) = 'purchase') AS purchase_count,
       first(page_url ORDER BY event_time, id) AS entry_page,
       last(page_url ORDER BY event_time, id) AS exit_page
FROM numbered
GROUP BY user_id, session_no
