WITH peak AS (
    SELECT o.ring_id, ring_size, member_id,
           stddev_pop(epoch(sale_time::TIME)) OVER same_hour AS raw_sale_time,
           stddev_pop(need_money) OVER same_hour AS raw_paid,
           stddev_pop(discount_money_sum) OVER same_hour AS raw_discount
    FROM ring_orders o JOIN ring_busiest_hours h
      ON h.ring_id = o.ring_id AND busy_date = sale_time::DATE AND busy_hour = hour(sale_time)
    WHERE activity = 'sale'
    WINDOW same_hour AS (PARTITION BY o.ring_id, busy_date)
), means AS (
    SELECT ring_id, ring_size, count(DISTINCT member_id) AS peak_members, avg(COLUMNS('^raw_'))
    FROM peak GROUP BY ring_id, ring_size
)
SELECT ring_id, ring_size, peak_members,
       peak_members / (ring_size * if(round(COLUMNS('^raw_'), 9) < 1, 0.001, COLUMNS('^raw_')))
FROM means
