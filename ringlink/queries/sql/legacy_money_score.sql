WITH members AS (
    SELECT ring_id, ring_size, sale_time::DATE AS sale_date, member_id,
           avg(need_money / nullif(ticket_money + need_money, 0)) AS share
    FROM legacy_ring_base GROUP BY ALL
), dates AS (
    SELECT ring_id, ring_size, sale_date, avg(share) AS mean, stddev_pop(share) AS deviation FROM members GROUP BY ALL
), raw AS (
    SELECT ring_id, ring_size, pow(2, avg(mean) - avg(deviation)) AS raw_score FROM dates GROUP BY ALL
)
SELECT *, CASE WHEN min(raw_score) OVER () < max(raw_score) OVER () * (1 - 1e-9)
               THEN (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER ())
          END AS money_score
FROM raw
