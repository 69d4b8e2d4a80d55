WITH RECURSIVE purchases AS (
    SELECT DISTINCT member_id, goods_code, sale_time
    FROM clean_orders JOIN order_lines USING (order_no)
    WHERE is_valid
), arcs AS (
    SELECT a.member_id, b.member_id AS neighbour
    FROM purchases a JOIN purchases b USING (goods_code)
    WHERE a.member_id <> b.member_id AND abs(epoch(a.sale_time) - epoch(b.sale_time)) < 300
    GROUP BY ALL
    HAVING count(DISTINCT least(a.sale_time, b.sale_time)::DATE) >= 2
), reached(member_id, origin) AS (
    SELECT member_id, member_id FROM arcs GROUP BY member_id HAVING member_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN arcs USING (member_id) WHERE origin < neighbour
)
SELECT group_id, count(*) OVER (PARTITION BY group_id) AS group_size, member_id, ring_id
FROM (SELECT member_id, min(origin) AS group_id FROM reached GROUP BY member_id)
JOIN (SELECT member_id FROM arcs GROUP BY member_id HAVING count(*) > 5) USING (member_id)
LEFT JOIN ring_members USING (member_id)
QUALIFY group_size > 8
