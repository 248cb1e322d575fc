SELECT * EXCLUDE (row_pos, slice, canceled) FROM @prepared_rows
