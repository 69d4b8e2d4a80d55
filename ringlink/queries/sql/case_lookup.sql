WITH stopped AS (
    FROM clean_orders WHERE order_no IN (SELECT order_no FROM intercepted_orders_report)
), asked AS (
    SELECT 'member' AS case_kind, member_id::VARCHAR AS case_value FROM stopped
    UNION SELECT 'phone', recept_phone FROM stopped
    UNION SELECT 'ring', ring_id::VARCHAR FROM stopped JOIN ring_members USING (member_id)
), findable AS (
    SELECT 'member' AS case_kind, member_id::VARCHAR AS case_value, member_id FROM member_identities
    UNION SELECT 'phone', recept_phone, member_id FROM member_identities
    UNION SELECT 'ring', ring_id::VARCHAR, member_id FROM ring_members
), answers AS (
    SELECT case_kind, case_value, member_id, register_time, ring_id, ring_size, score,
           (SELECT count(*) FROM member_identities i WHERE i.member_id = f.member_id) AS identity_rows,
           (SELECT count(*) FROM publish_block_list l WHERE l.member_id = f.member_id) AS listed_rows,
           member_id IN (SELECT member_id FROM member_whitelist) AS is_whitelisted
    FROM findable f
    LEFT JOIN clean_members USING (member_id)
    LEFT JOIN ring_members USING (member_id)
    LEFT JOIN ring_scores USING (ring_id, ring_size)
)
FROM asked LEFT JOIN answers USING (case_kind, case_value) WHERE case_value IS NOT NULL
