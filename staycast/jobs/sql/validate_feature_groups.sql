WITH checked_rows AS @prepared_rows,
     checked_slices AS (FROM @slice_names WHERE slice != 'test'),
     suite_columns AS (
         SELECT group_name AS suite, column_name, column_type, place
         FROM (SELECT DISTINCT group_name FROM feature_columns) LEFT JOIN @group_columns USING (group_name))
SELECT * EXCLUDE (rule_kind) RENAME (suite AS group_name) FROM @rule_results
