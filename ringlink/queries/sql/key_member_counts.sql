SELECT dimension, key_value, count(DISTINCT member_id) AS member_count
FROM member_identities
UNPIVOT (key_value FOR dimension IN (
    device_id AS 'device', recept_phone AS 'phone', recept_name AS 'name', ip, street,
    device_name, device_phone, device_street, ip_name, ip_phone, ip_street))
GROUP BY ALL
