SELECT entry_day, member_id,
       nullif(regexp_replace(COLUMNS('^(recept_.*|ip|device_id)$'), '^( *|999999)$', ''), '')
FROM exemptions
