WITH results AS (
    SELECT DATE '2018-04-01' AS result_day, * FROM $detect_rings(until 2018-04-01)
    UNION ALL SELECT DATE '2018-04-16', * FROM $detect_rings(until 2018-04-16)
    UNION ALL SELECT DATE '2018-04-17', * FROM $detect_rings(until 2018-04-17)
), receivers AS (
    FROM $blockable_receivers(until 2018-04-01)
    UNION ALL FROM $blockable_receivers(until 2018-04-16)
    UNION ALL FROM $blockable_receivers(until 2018-04-17)
), listed AS (
    SELECT o.*, ip, device_id, register_time, ring_id, ring_size, '严重怀疑' AS suspicion, max(result_day) AS last_run_day
    FROM receivers o JOIN results r ON r.member_id = o.member_id AND result_day <= run_day
    WHERE NOT EXISTS (
        FROM $typed_exemptions(2018-04-17) e
        WHERE entry_day <= run_day::VARCHAR AND (
            e.member_id = o.member_id OR e.recept_phone = o.recept_phone
            OR e.recept_address_detail = o.recept_address_detail OR e.device_id = r.device_id)
    )
    GROUP BY ALL
)
SELECT *, max(run_day) OVER same_row = DATE '2018-04-17' AS is_current
FROM listed
WINDOW same_row AS (
    PARTITION BY member_id, recept_name, recept_phone, recept_address_detail, ip, device_id, ring_id, ring_size
)
