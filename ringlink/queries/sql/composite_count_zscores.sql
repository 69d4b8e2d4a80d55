WITH counts AS (
    SELECT dimension, key_value, count(DISTINCT member_id) AS member_count
    FROM (
        SELECT i.*, a.member_id IS NOT NULL AS is_active
        FROM member_identities i
        LEFT JOIN active_receivers a USING (member_id, recept_name, recept_phone, recept_address_detail)
    ) UNPIVOT (key_value FOR dimension IN (ip_name, ip_phone, ip_street, ip_device, device_name, device_phone,
                                           device_street, phone_street, phone_name, name_street))
    GROUP BY ALL
    HAVING bool_or(is_active)
)
SELECT *, (member_count - avg(member_count) OVER kind) / nullif(stddev_samp(member_count) OVER kind, 0) AS z_score
FROM counts
WINDOW kind AS (PARTITION BY dimension)
