WITH checks(table_name, check_name, failed_rows) AS (
    SELECT 'tracking_events', 'repeated', count(*)
    FROM (FROM tracking_events EXCEPT ALL SELECT DISTINCT * FROM tracking_events)
    UNION ALL SELECT 'order_snap', 'repeated', count(*) - count(DISTINCT order_no) FROM order_snap
    UNION ALL SELECT 'order_details', 'repeated', count(*) - count(DISTINCT order_detail_no) FROM order_details
    UNION ALL SELECT 'member_coupons', 'repeated', count(*)
    FROM (FROM member_coupons EXCEPT ALL SELECT DISTINCT * FROM member_coupons)
    UNION ALL SELECT 'tracking_events', 'unreadable_time', count(*) FROM typed_events WHERE event_time IS NULL
    UNION ALL SELECT 'order_snap', 'unreadable_time', count(*)
    FROM order_snap JOIN clean_orders o USING (order_no) WHERE o.sale_time IS NULL
    UNION ALL SELECT 'member_snap', 'unreadable_time', count(*) FROM clean_members WHERE register_time IS NULL
    UNION ALL SELECT 'member_coupons', 'unreadable_time', count(*) FROM typed_coupons WHERE acquire_time IS NULL
    UNION ALL SELECT 'tracking_events', 'missing_link_value', count(*) FROM typed_events WHERE device_id IS NULL
    UNION ALL SELECT 'order_details', 'missing_link_value', count(*)
    FROM order_details WHERE regexp_full_match(coalesce(device_no, ''), ' *|999999')
    UNION ALL SELECT 'parent_orders', 'missing_link_value', count(*)
    FROM parent_orders WHERE regexp_full_match(coalesce(user_ip, ''), ' *|999999')
    UNION ALL SELECT 'order_snap', 'missing_link_value', count(*)
    FROM order_snap JOIN clean_orders o USING (order_no)
    WHERE o.recept_name IS NULL OR o.recept_phone IS NULL OR o.recept_address_detail IS NULL
    UNION ALL SELECT 'tracking_events', 'unknown_member', count(member_id)
    FROM tracking_events ANTI JOIN member_snap USING (member_id)
    UNION ALL SELECT 'order_snap', 'unknown_member', count(member_id)
    FROM order_snap ANTI JOIN member_snap USING (member_id)
    UNION ALL SELECT 'member_coupons', 'unknown_member', count(member_id)
    FROM member_coupons ANTI JOIN member_snap USING (member_id)
    UNION ALL SELECT 'order_details', 'unknown_order', count(*) FROM order_details ANTI JOIN order_snap USING (order_no)
), totals(table_name, total_rows) AS (
    SELECT 'tracking_events', count(*) FROM tracking_events
    UNION ALL SELECT 'order_snap', count(*) FROM order_snap
    UNION ALL SELECT 'order_details', count(*) FROM order_details
    UNION ALL SELECT 'parent_orders', count(*) FROM parent_orders
    UNION ALL SELECT 'member_snap', count(*) FROM member_snap
    UNION ALL SELECT 'member_coupons', count(*) FROM member_coupons
)
SELECT table_name, check_name, total_rows, failed_rows FROM checks JOIN totals USING (table_name)
