WITH peak AS (
    SELECT o.ring_id, ring_size, member_id,
           stddev_pop(epoch(register_time::TIME)) OVER (PARTITION BY o.ring_id, busy_date) AS deviation
    FROM ring_orders o JOIN ring_busiest_hours h
      ON h.ring_id = o.ring_id AND busy_date = register_time::DATE AND busy_hour = hour(register_time)
    WHERE activity = 'register'
)
SELECT ring_id, ring_size, count(DISTINCT member_id) AS peak_members, avg(deviation) AS mean_deviation,
       peak_members / (ring_size * if(mean_deviation < 1e-9, 0.001, mean_deviation)) AS raw_register
FROM peak
GROUP BY ring_id, ring_size
