-- The share of each week's new users who are active in later weeks.
WITH activity AS (
    SELECT DISTINCT user_id,
           date_trunc('week', make_timestamp(epoch_us(event_time))::DATE)::DATE AS week
    FROM clickstream
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM activity
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM activity
JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_no, cohort_size
