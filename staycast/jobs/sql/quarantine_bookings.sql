SELECT * EXCLUDE (row_pos, slice) FROM @split_rows JOIN @broken_rules USING (row_pos)
