SELECT street, count(DISTINCT f.member_id) AS modelled_members, count(DISTINCT r.member_id) AS flagged_members,
       count(DISTINCT ring_id) AS ring_count
FROM build_member_features f LEFT JOIN ring_members r ON r.member_id = f.member_id
WHERE street IS NOT NULL
GROUP BY street
