SELECT member_id, ip, device_id, recept_name, recept_phone, recept_address_detail,
       coalesce(COLUMNS('^n_(.*)') / nullif(stddev_samp(COLUMNS('^n_(.*)')) OVER (), 0), 0.0) AS 'scaled_\1'
FROM build_member_features
