SELECT member_id, member_level_id, ecp_ind,
       member_id IN (SELECT member_id FROM clean_orders WHERE member_id IS NOT NULL) AS has_bought,
       member_id IN (SELECT member_id FROM build_member_features) AS is_modelled,
       member_id IN (SELECT member_id FROM ring_members) AS in_ring,
       member_id IN (SELECT member_id FROM publish_block_list) AS is_listed
FROM clean_members
