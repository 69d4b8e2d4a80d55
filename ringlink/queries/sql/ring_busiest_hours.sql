WITH hours AS (
    SELECT ring_id, activity, moment::DATE AS busy_date, hour(moment)::INTEGER AS busy_hour,
           count(DISTINCT member_id) AS member_count
    FROM (
        SELECT ring_id, member_id, 'register' AS activity, register_time AS moment FROM ring_orders
        UNION ALL SELECT ring_id, member_id, 'sale', sale_time FROM ring_orders WHERE is_settled
    )
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
FROM hours
WHERE member_count > 2
QUALIFY row_number() OVER (PARTITION BY ring_id, activity, busy_date ORDER BY member_count DESC, busy_hour) = 1
