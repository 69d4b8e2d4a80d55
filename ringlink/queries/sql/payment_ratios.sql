SELECT order_no, member_id, need_money / nullif(ticket_money + need_money, 0) AS paid_share,
       online_total_discount_amt / nullif(online_last_need_amt, 0) AS discount_ratio
FROM clean_orders LEFT JOIN clean_members USING (member_id)
WHERE is_valid
