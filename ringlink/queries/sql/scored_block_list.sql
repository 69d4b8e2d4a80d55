SELECT $run_day AS run_day, l.*, score, register_score, device_score, sale_time_score, paid_score, discount_score
FROM publish_block_list l LEFT JOIN ring_scores s ON s.ring_id = l.ring_id
