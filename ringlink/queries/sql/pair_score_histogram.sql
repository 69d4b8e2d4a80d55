SELECT p.base_points, count(*) AS pair_count, count(s.total_points) AS strong_count
FROM pair_scores p LEFT JOIN strong_edges s USING (member_a, member_b)
GROUP BY ALL
