SELECT coupon_code, member_id, coupon_type,
       try_strptime(regexp_extract(COLUMNS('_time$'), '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)(\.\d+)?$', 1),
                    '%Y-%m-%d %H:%M:%S')
FROM member_coupons
