FROM suspect_rows
WHERE suspicion = '严重怀疑' AND recept_phone IS NOT NULL
  AND recept_phone NOT IN (SELECT phone FROM load_phone_whitelist)
  AND member_id NOT IN (SELECT member_id FROM member_whitelist)
