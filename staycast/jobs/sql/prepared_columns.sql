-- The prepared columns and the label, with Spark's names for their types.
SELECT column_name, column_type, row_number() OVER () AS place,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE SELECT * EXCLUDE (row_pos, slice) FROM @prepared_rows)
