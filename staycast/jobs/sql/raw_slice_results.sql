-- The raw suite on each slice's features and the label suite on its labels.
WITH checked_rows AS @split_rows,
     checked_slices AS @slice_names,
     suite_columns AS (
         SELECT 'raw' AS suite, * FROM @booking_columns WHERE column_name != 'canceled'
         UNION ALL
         SELECT 'label', * FROM @booking_columns WHERE column_name IN ('bookingid', 'canceled'))
SELECT * FROM @rule_results
