WITH dates AS (
    SELECT ring_id, ring_size,
           if(count(DISTINCT member_id) = 1, 9999, stddev_pop(epoch(register_time::TIME))) AS spread
    FROM legacy_ring_base WHERE register_time IS NOT NULL GROUP BY ring_id, ring_size, register_time::DATE
), devices AS (
    SELECT ring_id, count(*) AS device_count
    FROM (SELECT DISTINCT ring_id, device_id FROM legacy_ring_base) GROUP BY ALL
), raw AS (
    SELECT ring_id, ring_size,
           log10(ring_size) / ((device_count + count(*)) * if(avg(spread) < 1e-9, 1, avg(spread))) AS raw_score
    FROM dates JOIN devices USING (ring_id) GROUP BY ring_id, ring_size, device_count
)
SELECT *, CASE WHEN min(raw_score) OVER () < max(raw_score) OVER () * (1 - 1e-9)
               THEN (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER ())
          END AS register_score
FROM raw
