SELECT phone, member_id FROM clean_orders JOIN load_phone_whitelist ON phone = recept_phone WHERE member_id IS NOT NULL
UNION SELECT phone, member_id FROM clean_members JOIN load_phone_whitelist ON phone = mobile
UNION SELECT mobile, member_id FROM clean_members WHERE member_level_id = 40
