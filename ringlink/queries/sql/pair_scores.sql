SELECT member_a, member_b, sum(points)::INTEGER AS base_points
FROM (
    SELECT DISTINCT dimension, a.member_id AS member_a, b.member_id AS member_b
    FROM link_keys a JOIN link_keys b USING (dimension, key_value)
    WHERE a.member_id < b.member_id
) JOIN dimension_points USING (dimension)
GROUP BY ALL
HAVING base_points >= 15
