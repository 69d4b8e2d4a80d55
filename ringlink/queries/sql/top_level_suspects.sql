FROM suspect_rows WHERE member_id IN (SELECT member_id FROM clean_members WHERE member_level_id = 40)
