SELECT member_id, count(DISTINCT acquire_time) AS coupon_count, max(acquire_time) AS last_coupon_time,
       first(coupon_type ORDER BY acquire_time DESC, coupon_type DESC NULLS LAST) AS last_coupon_type
FROM typed_coupons
WHERE member_id IS NOT NULL AND acquire_time IS NOT NULL
GROUP BY member_id
