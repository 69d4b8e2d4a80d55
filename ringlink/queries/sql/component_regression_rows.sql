SELECT component_id, f.*
FROM member_components JOIN regression_features f USING (member_id)
WHERE member_id <> component_id
  AND register_time IS NOT NULL AND first_sale_epoch IS NOT NULL AND last_sale_epoch IS NOT NULL
