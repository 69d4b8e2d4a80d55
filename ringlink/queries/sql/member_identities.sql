SELECT DISTINCT member_id, ip, device_id, recept_name, recept_phone, recept_address_detail, street,
       ip || '|' || recept_name AS ip_name,
       ip || '|' || recept_phone AS ip_phone,
       ip || '|' || street AS ip_street,
       ip || '|' || device_id AS ip_device,
       device_id || '|' || recept_name AS device_name,
       device_id || '|' || recept_phone AS device_phone,
       device_id || '|' || street AS device_street,
       recept_phone || '|' || street AS phone_street,
       recept_phone || '|' || recept_name AS phone_name,
       recept_name || '|' || street AS name_street
FROM clean_orders LEFT JOIN member_devices USING (member_id)
WHERE is_valid AND member_id IS NOT NULL
