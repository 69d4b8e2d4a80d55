WITH typed AS (
    SELECT order_no, member_id, parent_order_no, need_money, ticket_money, discount_money_sum, sale_money_sum,
           try_strptime(regexp_extract(sale_time, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
                        '%Y-%m-%d %H:%M:%S') AS sale_time,
           coalesce(online_order_ind = '1', false) AS is_online,
           coalesce(online_order_ind = '1' AND order_va_ind = '1', false) AS is_valid,
           coalesce(regexp_full_match(order_valid_ind, '0{0,8}1'), false) AS is_settled,
           nullif(regexp_replace(COLUMNS('^(recept_.*|order_source|order_type)$'), '^( *|999999)$', ''), '')
    FROM order_snap
)
SELECT DISTINCT order_no, member_id, parent_order_no, sale_time, is_online, is_valid, is_settled,
       recept_name, recept_phone, recept_address_detail,
       nullif(regexp_replace(regexp_extract(recept_address_detail, '^[^0-x]*'), '^ *$', ''), '') AS street,
       need_money, ticket_money, discount_money_sum, sale_money_sum, order_source, order_type
FROM typed
