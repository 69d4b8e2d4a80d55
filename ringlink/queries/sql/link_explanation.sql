WITH links AS (
    SELECT DISTINCT ring_id, member_a, member_b, total_points
    FROM strong_edges JOIN ring_members ON member_id IN (member_a, member_b)
), measured AS (
    UNPIVOT (
        SELECT member_id, epoch(COLUMNS('_time$')), COLUMNS('_amt$|coupon_count|coupon_type')::DOUBLE
        FROM member_behaviour
    ) ON COLUMNS(* EXCLUDE member_id) INTO NAME reason VALUE amount
), tests(reason, below, points) AS (
    VALUES ('register_time', 300, 15), ('online_first_sale_time', 300, 10), ('online_last_sale_time', 300, 10),
           ('last_coupon_time', 300, 5), ('online_total_sale_amt', 10, 15), ('online_total_discount_amt', 10, 15),
           ('online_first_sale_amt', 10, 5), ('online_last_sale_amt', 10, 5), ('online_last_discount_amt', 5, 2),
           ('online_first_discount_amt', 5, 1), ('coupon_count', 3, 2), ('last_coupon_type', 1, 1)
)
SELECT links.*, 'shared' AS kind, a.dimension AS reason, a.key_value, member_count AS key_members,
       NULL::DOUBLE AS distance,
       if(a.key_value = min(a.key_value) OVER (PARTITION BY member_a, member_b, a.dimension), p.points, 0) AS points
FROM links
JOIN link_keys a ON a.member_id = member_a
JOIN link_keys b ON b.member_id = member_b AND b.dimension = a.dimension AND b.key_value = a.key_value
JOIN key_member_counts c ON c.dimension = a.dimension AND c.key_value = a.key_value
JOIN dimension_points p ON p.dimension = a.dimension
UNION ALL
SELECT links.*, 'behaviour', a.reason, NULL, NULL, abs(a.amount - b.amount), points
FROM links
JOIN measured a ON a.member_id = member_a
JOIN measured b ON b.member_id = member_b AND b.reason = a.reason
JOIN tests ON tests.reason = a.reason AND abs(a.amount - b.amount) < below
