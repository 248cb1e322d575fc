-- One row per booking row and column, with the value as text.
SELECT *, true AS is_numeric
FROM (SELECT row_pos, COLUMNS(* EXCLUDE (row_pos, slice))::VARCHAR FROM @split_rows)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_pos))))
