SELECT DISTINCT dimension, key_value, member_id
FROM feature_keys
QUALIFY is_dated AND key_value IS NOT NULL AND member_count > CASE
    WHEN dimension IN ('street', 'name') THEN nullif(stddev_samp(member_count) OVER (PARTITION BY dimension), 0)
    ELSE 2 END
