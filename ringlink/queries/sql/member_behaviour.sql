SELECT member_id, register_time, coalesce(ecp_ind, 999999) AS ecp_ind, online_first_sale_time, online_last_sale_time,
       coalesce(COLUMNS('_amt$'), 0.0),
       coalesce(coupon_count, 0) AS coupon_count, last_coupon_time, coalesce(last_coupon_type, 0.0) AS last_coupon_type
FROM buyers LEFT JOIN clean_members USING (member_id) LEFT JOIN coupon_features USING (member_id)
