SELECT component_id AS ring_id, count(*) OVER (PARTITION BY component_id) AS ring_size, member_id
FROM member_components
WHERE degree > 5
QUALIFY ring_size > 8
