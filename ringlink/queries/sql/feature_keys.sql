SELECT member_id, dimension, key_value, member_count,
       register_time IS NOT NULL AND online_first_sale_time IS NOT NULL
           AND online_last_sale_time IS NOT NULL AS is_dated
FROM build_member_features, LATERAL (VALUES
    ('device', device_id, n_device), ('phone', recept_phone, n_phone), ('ip', ip, n_ip),
    ('street', street, n_street), ('name', recept_name, n_name),
    ('device_name', device_name, n_device_name), ('device_phone', device_phone, n_device_phone),
    ('device_street', device_street, n_device_street),
    ('ip_name', ip_name, n_ip_name), ('ip_phone', ip_phone, n_ip_phone), ('ip_street', ip_street, n_ip_street)
) AS held(dimension, key_value, member_count)
