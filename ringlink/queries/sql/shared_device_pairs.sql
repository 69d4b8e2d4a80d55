WITH users AS (
    FROM (SELECT DISTINCT device_id, member_id FROM sign_ins) QUALIFY count(*) OVER (PARTITION BY device_id) > 2
)
SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) AS shared_devices
FROM users a JOIN users b USING (device_id)
WHERE a.member_id < b.member_id
GROUP BY ALL
