SELECT ring_id, ring_size, count(*) OVER (PARTITION BY ring_id) AS cohort_size, member_id, register_time
FROM ring_members JOIN clean_members USING (member_id)
WHERE year(register_time) = 2018 AND month(register_time) = 3
QUALIFY cohort_size > 8
