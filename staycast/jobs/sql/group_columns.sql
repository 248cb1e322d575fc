-- The listed columns of each feature group that exist, numbered from 1.
SELECT group_name, column_name, column_type, data_type, description,
       row_number() OVER (PARTITION BY group_name ORDER BY column_no, column_name) AS place
FROM feature_columns JOIN @prepared_columns USING (column_name)
