WITH held AS (
    SELECT *,
           key_value IS NOT NULL AND count(DISTINCT member_id) OVER (PARTITION BY dimension, key_value) > 2 AS is_shared
    FROM feature_keys
)
SELECT dimension,
       count(DISTINCT member_id) FILTER (key_value IS NOT NULL) AS members_with_value,
       count(DISTINCT member_id) FILTER (key_value IS NULL) AS members_with_null,
       count(DISTINCT key_value) AS distinct_values,
       count(DISTINCT key_value) FILTER (is_shared) AS shared_values,
       count(DISTINCT member_id) FILTER (is_shared) AS members_on_shared
FROM dimension_points LEFT JOIN held USING (dimension)
GROUP BY dimension
