SELECT if(grouping(member_level_id) = 1, 'all', coalesce(member_level_id::VARCHAR, 'unknown')) AS member_level,
       count(*) AS member_count, count(*) FILTER (NOT has_bought) AS non_buyers, count(*) FILTER (has_bought) AS buyers,
       count(*) FILTER (has_bought AND ecp_ind = 1) AS marked_buyers,
       count(*) FILTER (has_bought AND ecp_ind = 0) AS ordinary_buyers,
       count(*) FILTER (is_modelled) AS modelled, count(*) FILTER (in_ring) AS in_rings,
       count(*) FILTER (is_listed) AS listed
FROM member_funnel
GROUP BY ROLLUP (member_level_id)
