WITH lines AS (
    SELECT goods_code, ring_id, r.member_id, coalesce(round(100 * line_discount), 0)::BIGINT AS cents
    FROM order_lines JOIN clean_orders o USING (order_no) LEFT JOIN ring_members r ON r.member_id = o.member_id
    WHERE is_valid AND goods_code IS NOT NULL
)
SELECT goods_code, count(DISTINCT ring_id) AS ring_count, count(DISTINCT member_id) AS ring_member_count,
       count(ring_id) AS ring_lines, (sum(cents) FILTER (ring_id IS NOT NULL))::BIGINT AS ring_discount_cents,
       count(*) AS all_lines, sum(cents)::BIGINT AS all_discount_cents
FROM lines
GROUP BY goods_code
HAVING ring_lines > 0
