WITH checked_rows AS @prepared_rows,
     checked_slices AS @slice_names,
     suite_columns AS (SELECT 'prepared' AS suite, * FROM @prepared_columns WHERE column_name != 'canceled')
SELECT * FROM @rule_results
