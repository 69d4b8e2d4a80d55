SELECT member_id, ip, device_id, recept_name, recept_phone, recept_address_detail,
       (member_id IN (SELECT member_id FROM ring_members))::INTEGER AS label, COLUMNS('^n_')
FROM build_member_features
