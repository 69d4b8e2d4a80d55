WITH typed AS (
    SELECT member_id, COLUMNS('_amt$'),
           try_strptime(regexp_extract(COLUMNS('_time$'), '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
                        '%Y-%m-%d %H:%M:%S'),
           try_cast(regexp_extract(COLUMNS('ecp_ind|member_level_id'), '^\d{1,9}$') AS INTEGER),
           nullif(regexp_replace(mobile, '^( *|999999)$', ''), '') AS mobile
    FROM member_snap
)
SELECT member_id, register_time, ecp_ind, mobile, member_level_id, online_first_sale_time, online_last_sale_time,
       online_first_sale_amt, online_first_discount_amt, online_first_need_amt,
       online_last_sale_amt, online_last_discount_amt, online_last_need_amt,
       online_total_sale_amt, online_total_discount_amt, online_total_need_amt
FROM typed
