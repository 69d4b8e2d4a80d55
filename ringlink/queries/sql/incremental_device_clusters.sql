WITH RECURSIVE users AS (
    SELECT 'after' AS stage, member_id, device_id FROM sign_ins
    UNION SELECT 'before', member_id, device_id FROM sign_ins WHERE event_time < $run_day
), arcs AS (
    SELECT stage, unnest([member_id, first_user]) AS member_id, unnest([first_user, member_id]) AS neighbour
    FROM (SELECT *, min(member_id) OVER (PARTITION BY stage, device_id) AS first_user FROM users)
), reached(stage, member_id, origin) AS (
    SELECT stage, member_id, member_id FROM users
    UNION
    SELECT stage, neighbour, origin FROM reached JOIN arcs USING (stage, member_id) WHERE origin < neighbour
)
SELECT member_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
       min(origin) FILTER (stage = 'before') AS previous_cluster_id
FROM reached
GROUP BY member_id
