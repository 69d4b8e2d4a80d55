WITH RECURSIVE thresholds(threshold) AS (VALUES (60), (65), (70), (80)),
arcs AS (
    SELECT threshold, unnest([member_a, member_b]) AS member_id, unnest([member_b, member_a]) AS neighbour
    FROM edge_scores JOIN thresholds ON total_points > threshold
    WHERE bonus_points > 10
), reached(threshold, member_id, origin) AS (
    SELECT threshold, member_id, member_id FROM arcs GROUP BY threshold, member_id HAVING member_id < min(neighbour)
    UNION
    SELECT threshold, neighbour, origin FROM reached JOIN arcs USING (threshold, member_id) WHERE origin < neighbour
), parts AS (
    SELECT threshold, component_id, sum(degree) // 2 AS edges, count(*) FILTER (degree > 5) AS kept
    FROM (SELECT threshold, member_id, min(origin) AS component_id FROM reached GROUP BY ALL)
    JOIN (SELECT threshold, member_id, count(*) AS degree FROM arcs GROUP BY ALL) USING (threshold, member_id)
    GROUP BY ALL
)
SELECT threshold, coalesce(sum(edges), 0)::BIGINT AS edge_count, count(component_id) AS component_count,
       count(*) FILTER (kept > 8) AS ring_count,
       coalesce(sum(kept) FILTER (kept > 8), 0)::BIGINT AS ring_member_count,
       coalesce(max(kept) FILTER (kept > 8), 0) AS largest_ring
FROM thresholds LEFT JOIN parts USING (threshold)
GROUP BY threshold
