SELECT member_a, member_b, base_points,
       if(abs(epoch(a.register_time) - epoch(b.register_time)) < 300, 15, 0)
       + if(abs(epoch(a.online_first_sale_time) - epoch(b.online_first_sale_time)) < 300, 10, 0)
       + if(abs(epoch(a.online_last_sale_time) - epoch(b.online_last_sale_time)) < 300, 10, 0)
       + if(abs(epoch(a.last_coupon_time) - epoch(b.last_coupon_time)) < 300, 5, 0)
       + if(abs(a.online_total_sale_amt - b.online_total_sale_amt) < 10, 15, 0)
       + if(abs(a.online_total_discount_amt - b.online_total_discount_amt) < 10, 15, 0)
       + if(abs(a.online_first_sale_amt - b.online_first_sale_amt) < 10, 5, 0)
       + if(abs(a.online_last_sale_amt - b.online_last_sale_amt) < 10, 5, 0)
       + if(abs(a.online_last_discount_amt - b.online_last_discount_amt) < 5, 2, 0)
       + if(abs(a.online_first_discount_amt - b.online_first_discount_amt) < 5, 1, 0)
       + if(abs(a.coupon_count - b.coupon_count) < 3, 2, 0)
       + if(abs(a.last_coupon_type - b.last_coupon_type) < 1, 1, 0) AS bonus_points,
       base_points + bonus_points AS total_points
FROM pair_scores
JOIN member_behaviour a ON a.member_id = member_a
JOIN member_behaviour b ON b.member_id = member_b
