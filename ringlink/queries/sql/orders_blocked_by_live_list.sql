WITH listed AS MATERIALIZED (
    SELECT DATE '2018-04-01' AS night, * FROM $publish_block_list(until 2018-04-01)
    UNION ALL SELECT DATE '2018-04-16', * FROM $publish_block_list(until 2018-04-16)
), online AS (
    SELECT *, if(sale_time::DATE > DATE '2018-04-16', DATE '2018-04-16', DATE '2018-04-01') AS list_day
    FROM clean_orders
    WHERE is_online
), screened AS (
    SELECT order_no, member_id, sale_time,
           EXISTS (FROM listed l WHERE night = list_day AND l.member_id = o.member_id) AS by_member,
           EXISTS (FROM listed l WHERE night = list_day AND l.recept_phone = o.recept_phone) AS by_phone,
           EXISTS (FROM listed l WHERE night = list_day AND l.recept_address_detail = o.recept_address_detail)
               AS by_address,
           EXISTS (FROM listed JOIN order_lines d ON device_id = device_no
                   WHERE night = list_day AND d.order_no = o.order_no) AS by_device,
           list_day
    FROM online o
)
FROM screened WHERE by_member OR by_phone OR by_address OR by_device
