SELECT DISTINCT member_id, recept_name, recept_phone, recept_address_detail
FROM clean_orders
WHERE is_valid AND sale_time >= $run_day - INTERVAL 30 DAY
