WITH nights(run_day) AS (
    VALUES (DATE '2018-04-14'), (DATE '2018-04-15'), (DATE '2018-04-16')
), listed AS MATERIALIZED (
    SELECT DATE '2018-04-14' AS night, * FROM $publish_block_list(until 2018-04-14)
    UNION ALL SELECT DATE '2018-04-15', * FROM $publish_block_list(until 2018-04-15)
    UNION ALL SELECT DATE '2018-04-16', * FROM $publish_block_list(until 2018-04-16)
), screened AS (
    SELECT run_day, o.order_no, o.member_id, count(night) > 0 AS is_stopped
    FROM nights
    LEFT JOIN $clean_orders(2018-04-17) o ON is_online AND sale_time::DATE = run_day + 1
    LEFT JOIN $order_lines(2018-04-17) d ON d.order_no = o.order_no
    LEFT JOIN listed l ON night = run_day AND (
        l.member_id = o.member_id OR l.recept_phone = o.recept_phone
        OR l.recept_address_detail = o.recept_address_detail OR l.device_id = d.device_no)
    GROUP BY ALL
)
SELECT run_day, (SELECT count(DISTINCT member_id) FROM listed WHERE night = run_day) AS listed_members,
       count(order_no) AS online_orders, count(*) FILTER (is_stopped) AS stopped_orders,
       count(ring_id) AS flagged_orders, count(ring_id) FILTER (is_stopped) AS caught_orders,
       caught_orders / nullif(stopped_orders, 0) AS stop_precision,
       caught_orders / nullif(flagged_orders, 0) AS stop_recall
FROM screened LEFT JOIN $ring_members(2018-04-17) USING (member_id)
GROUP BY run_day
