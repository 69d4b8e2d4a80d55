SELECT order_no, nullif(regexp_replace(follow_up_action, '^( *|999999)$', ''), '') AS follow_up_action,
       try_strptime(regexp_extract(create_time, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
                    '%Y-%m-%d %H:%M:%S') AS create_time
FROM abnormal_orders
WHERE abn_code = '123'
