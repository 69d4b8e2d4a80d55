SELECT *,
       coalesce(member_id IN (SELECT member_id FROM typed_exemptions), false) AS by_member,
       coalesce(recept_phone IN (SELECT recept_phone FROM typed_exemptions), false) AS by_phone,
       coalesce(recept_name IN (SELECT recept_name FROM typed_exemptions), false) AS by_name,
       coalesce(device_id IN (SELECT device_id FROM typed_exemptions), false) AS by_device
FROM suspect_rows
WHERE by_member OR by_phone OR by_name OR by_device
