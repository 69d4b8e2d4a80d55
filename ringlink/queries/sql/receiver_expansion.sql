WITH seeds AS (
    SELECT ring_id, recept_name, recept_address_detail FROM member_identities JOIN ring_members USING (member_id)
), outsiders AS (
    FROM member_identities ANTI JOIN ring_members USING (member_id)
)
SELECT member_id, match_kind, count(DISTINCT ring_id) AS ring_count, min(ring_id) AS first_ring_id
FROM (
    SELECT member_id, 'name' AS match_kind, ring_id FROM outsiders JOIN seeds USING (recept_name)
    UNION ALL SELECT member_id, 'address', ring_id FROM outsiders JOIN seeds USING (recept_address_detail)
    UNION ALL SELECT member_id, 'name_address', ring_id
    FROM outsiders JOIN seeds USING (recept_name, recept_address_detail)
)
GROUP BY ALL
