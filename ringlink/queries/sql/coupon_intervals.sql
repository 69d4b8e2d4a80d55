SELECT member_id, avg(epoch(acquire_time) - epoch(create_time)) AS mean_claim_seconds,
       count(DISTINCT coupon_code) AS coupon_codes
FROM typed_coupons
WHERE member_id IS NOT NULL
GROUP BY member_id
