WITH blends AS (
    SELECT ring_id, register_score, money_score, coupon_score,
           0.2 * register_score + 0.3 * coupon_score + 0.5 * money_score AS blend
    FROM legacy_register_score JOIN legacy_money_score USING (ring_id) JOIN legacy_coupon_score USING (ring_id)
), scored AS (
    SELECT *, CASE WHEN max(blend) OVER () - min(blend) OVER () > 1e-9
                   THEN (blend - min(blend) OVER ()) / (max(blend) OVER () - min(blend) OVER ())
              END AS score
    FROM blends
)
SELECT ring_id, ring_size, score, member_id, ip, device_id, recept_name, recept_phone, recept_address_detail, street,
       register_time, mobile, register_score, money_score, coupon_score
FROM scored
JOIN similarity_rings USING (ring_id) JOIN member_identities USING (member_id) LEFT JOIN clean_members USING (member_id)
