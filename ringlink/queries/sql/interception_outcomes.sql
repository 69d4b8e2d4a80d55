WITH last_actions AS (
    SELECT DISTINCT ON (order_no) order_no, follow_up_action FROM interceptions
    ORDER BY create_time DESC NULLS LAST, follow_up_action NULLS LAST
)
SELECT ring_id, a.order_no IS NOT NULL AS is_intercepted, follow_up_action,
       count(DISTINCT o.order_no) AS order_count, count(DISTINCT member_id) AS member_count,
       sum(coalesce(round(100 * discount_money_sum), 0)::BIGINT)::BIGINT AS discount_cents,
       sum(coalesce(round(100 * ticket_money), 0)::BIGINT)::BIGINT AS coupon_cents
FROM clean_orders o LEFT JOIN ring_members USING (member_id) LEFT JOIN last_actions a ON a.order_no = o.order_no
WHERE is_online AND (a.order_no IS NOT NULL OR ring_id IS NOT NULL)
GROUP BY ALL
