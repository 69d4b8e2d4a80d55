SELECT year(register_time)::INTEGER AS period_year, 99 AS period_month, count(*) AS member_count
FROM clean_members WHERE year(register_time) <= 2017 GROUP BY ALL
UNION ALL
SELECT year(sale_time)::INTEGER, month(sale_time)::INTEGER, count(DISTINCT member_id)
FROM clean_orders WHERE year(sale_time) >= 2018 GROUP BY ALL
