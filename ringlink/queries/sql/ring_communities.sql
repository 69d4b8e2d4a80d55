WITH RECURSIVE voters AS (
    SELECT member_id, neighbour FROM strong_neighbours UNION SELECT member_id, member_id FROM strong_neighbours
), votes(step, member_id, label) AS (
    SELECT DISTINCT 0, member_id, member_id FROM voters
    UNION ALL
    SELECT step + 1, neighbour, first(label ORDER BY support DESC, label)
    FROM (SELECT step, neighbour, label, count(*) AS support FROM votes JOIN voters USING (member_id) GROUP BY ALL)
    WHERE step < 5
    GROUP BY step, neighbour
)
SELECT member_id, component_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM votes JOIN member_components USING (member_id)
WHERE step = 5
