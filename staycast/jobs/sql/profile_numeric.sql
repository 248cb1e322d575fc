WITH profiled_keys AS (SELECT unnest(['train', 'val', 'test']) AS slice, column_name FROM @booking_columns),
     profiled_cells AS (
         FROM (SELECT slice, COLUMNS(* EXCLUDE (slice, row_pos))::DOUBLE FROM @split_rows)
         UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (slice)))))
SELECT * FROM @value_profile
