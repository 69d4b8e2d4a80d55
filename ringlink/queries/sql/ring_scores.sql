WITH raw AS (
    SELECT ring_id, ring_size, raw_register AS register_score, raw_device AS device_score,
           raw_sale_time AS sale_time_score, raw_paid AS paid_score, raw_discount AS discount_score
    FROM ring_register_sync
    JOIN ring_device_concentration USING (ring_id, ring_size)
    JOIN ring_purchase_sync USING (ring_id, ring_size)
    WHERE raw_sale_time IS NOT NULL AND raw_paid IS NOT NULL AND raw_discount IS NOT NULL
), parts AS (
    SELECT ring_id, ring_size,
           if(min(COLUMNS('_score')) OVER () >= max(COLUMNS('_score')) OVER () * (1 - 1e-9), 0.5,
              (COLUMNS('_score') - min(COLUMNS('_score')) OVER ())
              / (max(COLUMNS('_score')) OVER () - min(COLUMNS('_score')) OVER ()))
    FROM raw
), blends AS (
    SELECT *, 0.2 * (register_score + device_score + sale_time_score + paid_score + discount_score) AS blend FROM parts
)
SELECT * EXCLUDE (blend),
       if(min(blend) OVER () >= max(blend) OVER () * (1 - 1e-9), 0.5,
          (blend - min(blend) OVER ()) / (max(blend) OVER () - min(blend) OVER ())) AS score
FROM blends
