SELECT member_id, o.ring_id AS old_ring_id, n.ring_id AS new_ring_id,
       CASE WHEN n.ring_id IS NULL THEN 'lost' WHEN o.ring_id IS NULL THEN 'gained' ELSE 'both' END AS outcome,
       member_id IN (SELECT member_id FROM build_member_features) AS is_modelled
FROM similarity_rings o FULL JOIN ring_members n USING (member_id)
