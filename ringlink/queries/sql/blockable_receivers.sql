SELECT DISTINCT $run_day AS run_day, member_id, recept_name, recept_phone, recept_address_detail
FROM clean_orders JOIN clean_members USING (member_id)
WHERE ecp_ind = 0 AND recept_phone IS NOT NULL
  AND recept_phone NOT IN (SELECT phone FROM load_phone_whitelist)
  AND member_id NOT IN (SELECT member_id FROM member_whitelist)
