SELECT i.*, b.* EXCLUDE (member_id),
       coalesce(c1.member_count, d.member_count, p.member_count) AS n_ip_phone,
       coalesce(c2.member_count, d.member_count, p.member_count) AS n_ip_name,
       coalesce(c3.member_count, d.member_count, p.member_count) AS n_ip_street,
       coalesce(c4.member_count, d.member_count, p.member_count) AS n_device_name,
       coalesce(c5.member_count, d.member_count, p.member_count) AS n_device_phone,
       coalesce(c6.member_count, d.member_count, p.member_count) AS n_device_street,
       coalesce(d.member_count, p.member_count) AS n_device,
       p.member_count AS n_phone,
       coalesce(c7.member_count, d.member_count, p.member_count) AS n_street,
       coalesce(c8.member_count, d.member_count, p.member_count) AS n_ip,
       c9.member_count AS n_name
FROM member_identities i
JOIN active_receivers USING (member_id, recept_name, recept_phone, recept_address_detail)
JOIN member_behaviour b USING (member_id)
LEFT JOIN (FROM key_member_counts WHERE dimension = 'device') d ON d.key_value = i.device_id
LEFT JOIN (FROM key_member_counts WHERE dimension = 'phone') p ON p.key_value = i.recept_phone
LEFT JOIN (FROM key_member_counts WHERE dimension = 'ip_phone') c1 ON c1.key_value = i.ip_phone
LEFT JOIN (FROM key_member_counts WHERE dimension = 'ip_name') c2 ON c2.key_value = i.ip_name
LEFT JOIN (FROM key_member_counts WHERE dimension = 'ip_street') c3 ON c3.key_value = i.ip_street
LEFT JOIN (FROM key_member_counts WHERE dimension = 'device_name') c4 ON c4.key_value = i.device_name
LEFT JOIN (FROM key_member_counts WHERE dimension = 'device_phone') c5 ON c5.key_value = i.device_phone
LEFT JOIN (FROM key_member_counts WHERE dimension = 'device_street') c6 ON c6.key_value = i.device_street
LEFT JOIN (FROM key_member_counts WHERE dimension = 'street') c7 ON c7.key_value = i.street
LEFT JOIN (FROM key_member_counts WHERE dimension = 'ip') c8 ON c8.key_value = i.ip
LEFT JOIN (FROM key_member_counts WHERE dimension = 'name') c9 ON c9.key_value = i.recept_name
