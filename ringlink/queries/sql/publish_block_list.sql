FROM untrusted_suspects s
WHERE NOT EXISTS (
    FROM typed_exemptions e
    WHERE e.member_id = s.member_id OR e.recept_phone = s.recept_phone
       OR e.recept_address_detail = s.recept_address_detail OR e.device_id = s.device_id
)
