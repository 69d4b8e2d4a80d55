SELECT dimension, key_value, count(*) AS member_count, string_agg(member_id, ',' ORDER BY member_id) AS member_list
FROM (
    SELECT 'ip' AS dimension, ip AS key_value, member_id FROM member_identities
    UNION SELECT 'device', device_id, member_id FROM member_identities
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING member_count > 1
