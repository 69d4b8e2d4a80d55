WITH lines AS (
    SELECT member_id, floor(avg(round(100 * sale_price)))::BIGINT AS price_cents,
           floor(avg(round(100 * line_discount)))::BIGINT AS discount_cents
    FROM clean_orders JOIN order_lines USING (order_no) WHERE is_valid GROUP BY member_id
), tickets AS (
    SELECT member_id, floor(avg(round(100 * ticket_money)))::BIGINT AS ticket_cents
    FROM clean_orders WHERE is_valid AND member_id IS NOT NULL GROUP BY member_id
), claims AS (
    SELECT member_id, min(acquire_time) AS first_coupon_time, max(acquire_time) AS last_coupon_time
    FROM typed_coupons GROUP BY member_id
)
SELECT member_id, mobile, register_time, online_first_sale_time, online_last_sale_time, first_coupon_time,
       last_coupon_time, round(100 * online_total_need_amt)::BIGINT AS total_need_cents, price_cents, discount_cents,
       discount_cents - ticket_cents AS coupon_use_cents, floor(mean_claim_seconds)::BIGINT AS claim_seconds
FROM tickets
LEFT JOIN clean_members USING (member_id) LEFT JOIN lines USING (member_id)
LEFT JOIN claims USING (member_id) LEFT JOIN coupon_intervals USING (member_id)
