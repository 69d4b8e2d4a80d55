WITH RECURSIVE runs AS (
    SELECT run_day, row_number() OVER (ORDER BY run_day) AS run FROM (SELECT DISTINCT run_day FROM ring_history)
), sets AS (
    SELECT run, run_day, ring_id, list(DISTINCT member_id) AS members
    FROM ring_history JOIN runs USING (run_day) GROUP BY ALL
), kin AS (
    SELECT c.run, c.ring_id, p.ring_id AS previous_ring_id, len(p.members) AS previous_ring_size,
           len(list_intersect(c.members, p.members)) AS shared_members,
           count(*) OVER (PARTITION BY c.run, c.ring_id) AS parents,
           count(*) OVER (PARTITION BY c.run, p.ring_id) AS children
    FROM sets c JOIN sets p ON p.run = c.run - 1 AND list_has_any(c.members, p.members)
), present AS (
    SELECT * EXCLUDE (members), len(members) AS ring_size FROM sets LEFT JOIN kin USING (run, ring_id)
    QUALIFY row_number() OVER (PARTITION BY run, ring_id ORDER BY shared_members DESC, previous_ring_id) = 1
), traced AS (
    SELECT *, run_day AS origin_day, ring_id AS origin_ring_id FROM present WHERE previous_ring_id IS NULL
    UNION ALL
    SELECT c.*, p.origin_day, p.origin_ring_id
    FROM traced p JOIN present c ON c.run = p.run + 1 AND c.previous_ring_id = p.ring_id
)
SELECT run_day, ring_id, ring_size,
       CASE WHEN parents IS NULL THEN 'new' WHEN parents > 1 THEN 'merged' WHEN children > 1 THEN 'split'
            WHEN shared_members = ring_size AND shared_members = previous_ring_size THEN 'same'
            WHEN ring_size > previous_ring_size THEN 'grown' WHEN ring_size < previous_ring_size THEN 'shrunk'
            ELSE 'changed' END AS change,
       previous_ring_id, coalesce(previous_ring_size, 0) AS previous_ring_size,
       coalesce(shared_members, 0) AS shared_members, origin_day, origin_ring_id
FROM traced
UNION ALL
SELECT runs.run_day, NULL, 0, 'gone', ring_id, ring_size, 0, origin_day, origin_ring_id
FROM traced t JOIN runs ON runs.run = t.run + 1
WHERE NOT EXISTS (FROM kin WHERE kin.run = runs.run AND kin.previous_ring_id = t.ring_id)
