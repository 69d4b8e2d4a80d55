WITH stopped AS (
    SELECT order_no, nullif(regexp_replace(COLUMNS('abn_log_record|follow_up_action'), '^( *|999999)$', ''), '')
    FROM abnormal_orders
    WHERE abn_code = '123'
      AND try_strptime(regexp_extract(create_time, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
                       '%Y-%m-%d %H:%M:%S')::DATE = $run_day
)
SELECT DISTINCT ring_id, ring_size, device_id, order_no, d.* EXCLUDE (order_no), abn_log_record, follow_up_action
FROM stopped
LEFT JOIN daily_order_details d USING (order_no)
LEFT JOIN publish_block_list b ON b.member_id = d.member_id
