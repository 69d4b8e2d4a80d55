SELECT DISTINCT split_part(line, ' ', 1) AS phone
FROM (SELECT unnest(regexp_split_to_array(raw_line, '[\r\n]')) AS line FROM phone_whitelist)
WHERE phone NOT IN ('', '999999')
