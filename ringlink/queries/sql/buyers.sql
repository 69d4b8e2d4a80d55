SELECT DISTINCT member_id FROM clean_orders WHERE is_valid AND member_id IS NOT NULL
