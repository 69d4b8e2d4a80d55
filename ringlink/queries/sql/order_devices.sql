SELECT DISTINCT o.member_id, p.user_ip AS ip, l.device_no AS device_id, o.sale_time
FROM clean_orders o
LEFT JOIN (FROM parent_orders WHERE NOT regexp_full_match(user_ip, ' *|999999')) p
       ON p.order_parent_no = o.parent_order_no
LEFT JOIN (FROM order_lines WHERE device_no IS NOT NULL) l ON l.order_no = o.order_no
WHERE o.is_online AND year(o.sale_time) >= 2018
