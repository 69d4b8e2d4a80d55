SELECT member_id,
       coalesce(COLUMNS('^(ip|device_id|recept_.*|street)$'), '999999'),
       coalesce(strftime(COLUMNS('_time$'), '%Y-%m-%d %H:%M:%S'), '999999'),
       coalesce(ecp_ind, 999999) AS ecp_ind,
       coalesce(COLUMNS('^online_total_'), 0.0)
FROM member_identities LEFT JOIN clean_members USING (member_id)
