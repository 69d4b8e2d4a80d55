SELECT ring_id, ring_size, member_id, ip, device_id, recept_name, recept_phone, recept_address_detail, street,
       register_time, order_no, is_settled, sale_time, need_money, ticket_money, discount_money_sum
FROM ring_members
JOIN build_member_features USING (member_id)
JOIN modelled_orders USING (member_id, recept_name, recept_phone, recept_address_detail)
