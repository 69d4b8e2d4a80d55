SELECT order_no, order_detail_no, member_id, recept_name, recept_phone, recept_address_detail, goods_code, goods_name,
       item_amount, line_discount, sale_sum, sale_money_sum, discount_money_sum, need_money, sale_time,
       order_source, order_type
FROM clean_orders JOIN order_lines USING (order_no)
WHERE sale_time::DATE = $run_day AND order_no IN (SELECT order_no FROM modelled_orders)
