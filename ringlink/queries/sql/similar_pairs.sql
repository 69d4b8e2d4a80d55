-- Closeness alone gives at most 17 points, so only rows with some equal value are compared.
WITH buyer AS (
    SELECT row_number() OVER () AS row_no, * FROM member_identities JOIN spend_profiles USING (member_id)
), held AS (
    SELECT row_no, member_id,
           unnest([device_id, recept_address_detail, recept_name, recept_phone, ip, street, mobile]) AS text
    FROM buyer
), candidates AS (
    SELECT DISTINCT a.row_no AS row_a, b.row_no AS row_b
    FROM held a JOIN held b USING (text) WHERE a.member_id < b.member_id
)
SELECT a.member_id AS member_a, b.member_id AS member_b,
       max(if(a.device_id = b.device_id, 20, 0) + if(a.recept_address_detail = b.recept_address_detail, 10, 0)
           + if(a.recept_name = b.recept_name, 10, 0) + if(a.recept_phone = b.recept_phone, 10, 0)
           + if(a.ip = b.ip, 5, 0) + if(a.street = b.street, 5, 0) + if(a.mobile = b.mobile, 10, 0)
           + if(abs(epoch(a.register_time) - epoch(b.register_time)) <= 10, 2, 0)
           + if(abs(epoch(a.online_first_sale_time) - epoch(b.online_first_sale_time)) <= 10, 1, 0)
           + if(abs(epoch(a.online_last_sale_time) - epoch(b.online_last_sale_time)) <= 10, 1, 0)
           + if(abs(epoch(a.first_coupon_time) - epoch(b.first_coupon_time)) <= 10, 1, 0)
           + if(abs(epoch(a.last_coupon_time) - epoch(b.last_coupon_time)) <= 10, 1, 0)
           + if(abs(a.total_need_cents - b.total_need_cents) < 1000, 3, 0)
           + if(abs(a.price_cents - b.price_cents) < 1000, 2, 0)
           + if(abs(a.discount_cents - b.discount_cents) < 1000, 2, 0)
           + if(abs(a.coupon_use_cents - b.coupon_use_cents) <= 1000, 1, 0)
           + if(abs(a.claim_seconds - b.claim_seconds) < 10 AND least(a.claim_seconds, b.claim_seconds) <= 20, 3, 0)
       ) AS points
FROM candidates JOIN buyer a ON a.row_no = row_a JOIN buyer b ON b.row_no = row_b
GROUP BY ALL
HAVING points > 20
