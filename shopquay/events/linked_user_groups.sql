-- The groups of users that shared addresses connect.
WITH RECURSIVE uses AS (
    SELECT * FROM (SELECT DISTINCT ip, user_id FROM clickstream WHERE ip NOT IN ('', 'unknown'))
    QUALIFY count(*) OVER (PARTITION BY ip) <= 20
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM uses AS a JOIN uses AS b USING (ip)
), reachable(user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM clickstream
    UNION
    SELECT user_id, there FROM reachable JOIN links ON here = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
