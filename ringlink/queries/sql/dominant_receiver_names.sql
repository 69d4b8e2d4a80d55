SELECT member_id, recept_name, count(*) AS order_count,
       regexp_matches(recept_name, '[^0-x](先生|女士|小姐)') AS is_honorific
FROM clean_orders
WHERE is_valid AND length(recept_name) > 1
  AND member_id IN (SELECT member_id FROM suspect_rows WHERE suspicion = '非常怀疑')
GROUP BY member_id, recept_name
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY order_count DESC, recept_name) = 1
