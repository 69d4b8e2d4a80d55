SELECT ring_id, ring_size, member_id, register_time, order_no, sale_time, recept_name, recept_phone,
       recept_address_detail, need_money, ticket_money, discount_money_sum, sale_money_sum
FROM ring_members JOIN clean_members USING (member_id) JOIN clean_orders USING (member_id)
WHERE is_valid AND register_time::DATE > DATE '2018-02-01' AND member_id NOT IN (SELECT member_id FROM member_whitelist)
