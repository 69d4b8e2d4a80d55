WITH sizes AS (SELECT dimension, key_value, count(*) AS size FROM link_keys GROUP BY ALL)
SELECT dimension, count(key_value) AS key_count,
       (SELECT count(DISTINCT member_id) FROM link_keys k WHERE k.dimension = d.dimension) AS member_count,
       coalesce(sum(size * (size - 1) // 2), 0)::BIGINT AS pair_count,
       coalesce(max(size), 0) AS largest_size,
       first(key_value ORDER BY size DESC, key_value) AS largest_key
FROM dimension_points d LEFT JOIN sizes USING (dimension)
GROUP BY dimension
