SELECT year(register_time)::INTEGER AS register_year, count(DISTINCT member_id) AS member_count
FROM modelled_orders LEFT JOIN clean_members USING (member_id)
GROUP BY ALL
