SELECT member_id, member_level_id::BIGINT AS member_level_id, ecp_ind::BIGINT AS ecp_ind, register_time,
       epoch(online_first_sale_time)::BIGINT AS first_sale_epoch,
       epoch(online_last_sale_time)::BIGINT AS last_sale_epoch,
       online_first_sale_amt, online_first_discount_amt, online_last_sale_amt, online_last_discount_amt,
       online_total_sale_amt, online_total_discount_amt, mean_claim_seconds, coupon_codes
FROM clean_members JOIN buyers USING (member_id) JOIN coupon_intervals USING (member_id)
