WITH screened AS (
    SELECT order_no, member_id, sale_time,
           coalesce(member_id IN (SELECT member_id FROM publish_block_list), false) AS by_member,
           coalesce(recept_phone IN (SELECT recept_phone FROM publish_block_list), false) AS by_phone,
           coalesce(recept_address_detail IN (SELECT recept_address_detail FROM publish_block_list), false)
               AS by_address,
           order_no IN (SELECT order_no FROM order_lines JOIN publish_block_list ON device_id = device_no) AS by_device
    FROM clean_orders
    WHERE is_online
)
FROM screened WHERE by_member OR by_phone OR by_address OR by_device
