WITH RECURSIVE arcs AS (
    SELECT unnest([member_a, member_b]) AS member_id, unnest([member_b, member_a]) AS neighbour FROM similar_pairs
), reached(member_id, origin) AS (
    SELECT member_id, member_id FROM arcs GROUP BY member_id HAVING member_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN arcs USING (member_id) WHERE origin < neighbour
)
SELECT ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, member_id
FROM (SELECT member_id, min(origin) AS ring_id FROM reached GROUP BY member_id)
QUALIFY ring_size > 5
