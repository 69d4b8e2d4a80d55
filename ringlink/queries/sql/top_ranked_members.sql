WITH RECURSIVE arcs AS (
    SELECT unnest([member_a, member_b]) AS member_id, unnest([member_b, member_a]) AS neighbour
    FROM edge_scores WHERE total_points > 70
), ranks(step, member_id, degree, page_rank, largest_change) AS (
    SELECT 0, member_id, count(*), 1::DOUBLE, 1::DOUBLE FROM arcs GROUP BY member_id
    UNION ALL
    SELECT step + 1, member_id, degree, next_rank, max(abs(next_rank - page_rank)) OVER ()
    FROM ranks JOIN (
        SELECT neighbour AS member_id, 0.15 + 0.85 * sum(page_rank / degree) AS next_rank
        FROM ranks JOIN arcs USING (member_id) GROUP BY neighbour
    ) USING (member_id)
    WHERE largest_change > 0.001
)
SELECT row_number() OVER (ORDER BY round(page_rank, 9) DESC, member_id)::INTEGER AS place, member_id, page_rank, degree
FROM ranks
WHERE largest_change <= 0.001
QUALIFY place <= 10
