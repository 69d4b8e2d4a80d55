WITH compared AS (
    SELECT member_id, coalesce(n.is_listed, false) AS has_entered, o.ring_id AS old_ring_id, n.ring_id AS new_ring_id,
           if(has_entered, o, n) AS unlisted
    FROM $list_standing(saved 2018-04-01) o FULL JOIN $list_standing(until 2018-04-17) n USING (member_id)
    WHERE coalesce(o.is_listed, false) <> has_entered
)
SELECT DISTINCT member_id, if(has_entered, 'entered', 'left') AS change, old_ring_id, new_ring_id,
       if(unlisted.ring_id IS NULL, 'ring', unlisted.cause) AS cause,
       unlisted.matched_column, unlisted.matched_value, unlisted.entry_day
FROM compared
