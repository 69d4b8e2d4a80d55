WITH matches AS (
    SELECT s.member_id, entry_day, unnest([
        {matched_column: 'member_id', matched_value: s.member_id::VARCHAR, named: e.member_id::VARCHAR},
        ('recept_phone', s.recept_phone, e.recept_phone),
        ('recept_address_detail', s.recept_address_detail, e.recept_address_detail),
        ('device_id', s.device_id, e.device_id)
    ], recursive := true)
    FROM suspect_rows s JOIN typed_exemptions e ON s.recept_phone IS NOT NULL
), reasons AS (
    SELECT member_id, 'whitelist' AS cause, 'phone' AS matched_column, phone AS matched_value, NULL AS entry_day
    FROM member_whitelist
    UNION ALL
    SELECT member_id, 'exemption', matched_column, matched_value, min(entry_day)
    FROM matches
    WHERE matched_value = named AND member_id NOT IN (SELECT member_id FROM member_whitelist)
    GROUP BY member_id, matched_column, matched_value
)
SELECT member_id, ring_id, member_id IN (SELECT member_id FROM publish_block_list) AS is_listed,
       cause, matched_column, matched_value, entry_day
FROM ring_members LEFT JOIN reasons USING (member_id)
