SELECT period_year, period_month, count(DISTINCT member_id) AS flagged_members, member_count,
       flagged_members / member_count AS flagged_share,
       count(DISTINCT ring_id) AS ring_count, max(ring_size) AS largest_ring
FROM (
    SELECT 2017 AS period_year, 99 AS period_month, * FROM $detect_rings(2017-12-31)
    UNION ALL SELECT 2018, 4, * FROM $detect_rings(2018-04-17)
) JOIN members_per_period USING (period_year, period_month)
GROUP BY period_year, period_month, member_count
