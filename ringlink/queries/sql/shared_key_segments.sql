SELECT dimension, key_value, min(member_id) AS first_member_id, count(*) AS member_count,
       string_agg(member_id, ',' ORDER BY member_id) AS member_list
FROM (SELECT dimension, key_value, unnest(string_split(member_list, ','))::BIGINT AS member_id FROM shared_key_index)
GROUP BY dimension, key_value, member_id >> 16
