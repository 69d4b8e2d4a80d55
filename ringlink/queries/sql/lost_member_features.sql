SELECT ring_id AS old_ring_id, member_id, ip, device_id, recept_name, recept_phone, recept_address_detail,
       COLUMNS('^n_')
FROM build_member_features JOIN similarity_rings USING (member_id)
WHERE member_id NOT IN (SELECT member_id FROM ring_members)
