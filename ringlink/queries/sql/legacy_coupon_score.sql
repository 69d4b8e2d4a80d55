WITH dates AS (
    SELECT ring_id, ring_size, count(DISTINCT member_id) AS members, count(DISTINCT acquire_time) AS claims,
           stddev_pop(epoch(acquire_time::TIME)) AS claim_deviation,
           stddev_pop(epoch(sale_time::TIME)) AS sale_deviation
    FROM legacy_ring_base WHERE acquire_time IS NOT NULL GROUP BY ring_id, ring_size, acquire_time::DATE
), raw AS (
    SELECT ring_id, ring_size,
           (avg(members / claim_deviation) FILTER (claim_deviation > 1e-9)
            + avg(members / sale_deviation) FILTER (sale_deviation > 1e-9))
           / nullif(avg(abs(members - claims)), 0) AS raw_score
    FROM dates GROUP BY ALL
)
SELECT *, CASE WHEN min(raw_score) OVER () < max(raw_score) OVER () * (1 - 1e-9)
               THEN (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER ())
          END AS coupon_score
FROM raw
