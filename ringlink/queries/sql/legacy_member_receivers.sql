SELECT DISTINCT member_id, ip, device_id, recept_name,
       nullif(regexp_replace(s.recept_phone, '^( *|999999)$', ''), '') AS recept_phone,
       recept_address_detail, street, ecp_ind
FROM clean_orders
JOIN sub_orders s USING (order_no) JOIN clean_members USING (member_id) JOIN order_devices USING (member_id)
WHERE is_online
