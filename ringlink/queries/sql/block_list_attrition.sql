SELECT CASE
           WHEN suspicion <> '严重怀疑' THEN 'marked'
           WHEN recept_phone IS NULL THEN 'no_phone'
           WHEN recept_phone IN (SELECT phone FROM load_phone_whitelist) THEN 'trusted_phone'
           WHEN member_id IN (SELECT member_id FROM member_whitelist) THEN 'whitelisted'
           WHEN member_id IN (SELECT member_id FROM typed_exemptions) THEN 'exempted_member_id'
           WHEN recept_phone IN (SELECT recept_phone FROM typed_exemptions) THEN 'exempted_recept_phone'
           WHEN recept_address_detail IN (SELECT recept_address_detail FROM typed_exemptions)
               THEN 'exempted_recept_address_detail'
           WHEN device_id IN (SELECT device_id FROM typed_exemptions) THEN 'exempted_device_id'
           ELSE 'listed'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT member_id) AS member_count
FROM suspect_rows
GROUP BY outcome
