SELECT 'build_member_features' AS output_name, count(*) AS row_count FROM build_member_features
UNION ALL SELECT 'modelled_orders', count(*) FROM modelled_orders
UNION ALL SELECT 'members_per_period', count(*) FROM members_per_period
UNION ALL SELECT 'member_whitelist', count(*) FROM member_whitelist
UNION ALL SELECT 'detect_rings', count(*) FROM detect_rings
UNION ALL SELECT 'publish_block_list', count(*) FROM publish_block_list
UNION ALL SELECT 'daily_order_details', count(*) FROM daily_order_details
UNION ALL FROM (
    SELECT 'daily_flagged_report', count(*) FROM daily_flagged_report
    UNION ALL SELECT 'intercepted_orders_report', count(*) FROM intercepted_orders_report
    UNION ALL SELECT 'ring_statistics_report', count(*)
    FROM members_per_period WHERE period_year = year($run_day) AND period_month IN (month($run_day), 99)
) WHERE EXISTS (FROM publish_block_list)
