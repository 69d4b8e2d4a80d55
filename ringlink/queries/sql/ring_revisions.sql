WITH that_night AS (FROM $detect_rings(until 2018-04-01)), rerun AS (FROM $detect_rings(2018-04-01))
SELECT DISTINCT member_id,
       CASE WHEN o.ring_id IS NULL THEN 'added'
            WHEN n.ring_id IS NULL THEN 'dropped'
            WHEN o.ring_id <> n.ring_id THEN 'moved'
            ELSE 'resized' END AS revision,
       o.ring_id AS old_ring_id, o.ring_size AS old_ring_size, n.ring_id AS new_ring_id, n.ring_size AS new_ring_size
FROM that_night o FULL JOIN rerun n USING (member_id)
WHERE (o.ring_id, o.ring_size) IS DISTINCT FROM (n.ring_id, n.ring_size)
