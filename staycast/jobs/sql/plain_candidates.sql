SELECT column_name AS feature, row_number() OVER (ORDER BY min((group_name, place))) AS candidate_no
FROM @group_columns
WHERE group_name IN ('categorical_features', 'numerical_features')
  AND data_type IN ('bigint', 'double') AND column_name NOT IN ('bookingid', 'canceled')
GROUP BY column_name
