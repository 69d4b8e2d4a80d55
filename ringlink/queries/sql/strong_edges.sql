FROM edge_scores WHERE total_points > 70 AND bonus_points > 10
