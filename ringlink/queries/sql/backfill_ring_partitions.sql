SELECT run_day, ring_id, ring_size, score, count(*) AS row_count
FROM (
    SELECT DATE '2018-04-16' AS run_day, * FROM $detect_rings(2018-04-16)
    UNION ALL SELECT DATE '2018-04-17', * FROM $detect_rings(2018-04-17)
)
GROUP BY ALL
