SELECT member_id, recept_name, recept_phone, recept_address_detail, ip, device_id, register_time, ring_id, ring_size,
       suspicion, min(run_day) AS first_run_day, max(run_day) AS last_run_day,
       last(COLUMNS('score$') ORDER BY run_day)
FROM (
    FROM $scored_block_list(2018-04-01)
    UNION ALL FROM $scored_block_list(2018-04-16)
    UNION ALL FROM $scored_block_list(2018-04-17)
)
GROUP BY ALL
