SELECT street, date_trunc('hour', sale_time) AS hour_start, count(DISTINCT member_id) AS member_count,
       count(*) AS order_count, stddev_pop(epoch(sale_time::TIME)) AS time_deviation
FROM clean_orders
WHERE is_valid AND member_id IS NOT NULL AND street IS NOT NULL AND sale_time IS NOT NULL
GROUP BY ALL
HAVING member_count > 2
