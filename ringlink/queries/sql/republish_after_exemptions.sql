SELECT s.*, count(e.entry_day) = 0 AS still_listed
FROM untrusted_suspects s LEFT JOIN typed_exemptions e
  ON e.member_id = s.member_id OR e.recept_phone = s.recept_phone
  OR e.recept_address_detail = s.recept_address_detail OR e.device_id = s.device_id
GROUP BY ALL
HAVING count(*) FILTER (e.entry_day < $run_day::VARCHAR) = 0
