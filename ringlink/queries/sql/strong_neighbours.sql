SELECT member_a AS member_id, member_b AS neighbour FROM strong_edges
UNION ALL
SELECT member_b, member_a FROM strong_edges
