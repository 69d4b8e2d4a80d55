SELECT ring_id, ring_size, count(DISTINCT member_id) FILTER (ecp_ind = 1) / ring_size AS ecp_share,
       max(n_ip) AS max_ip, max(n_device) AS max_device, max(n_street) AS max_street,
       max(n_name) AS max_name, max(n_phone) AS max_phone
FROM ring_members JOIN build_member_features USING (member_id)
GROUP BY ring_id, ring_size
