SELECT order_no, member_id, recept_name, recept_phone, recept_address_detail, sale_time, is_settled,
       need_money, ticket_money, discount_money_sum, sale_money_sum
FROM clean_orders JOIN active_receivers USING (member_id, recept_name, recept_phone, recept_address_detail)
WHERE is_valid
