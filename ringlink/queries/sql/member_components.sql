WITH RECURSIVE reached(member_id, origin) AS (
    SELECT member_id, member_id FROM strong_neighbours GROUP BY member_id HAVING member_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN strong_neighbours USING (member_id) WHERE origin < neighbour
)
SELECT member_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size, degree
FROM (SELECT member_id, min(origin) AS component_id FROM reached GROUP BY member_id)
JOIN (SELECT member_id, count(*) AS degree FROM strong_neighbours GROUP BY member_id) USING (member_id)
