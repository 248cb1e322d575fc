-- All bookings prepared, with their label, position and slice.
WITH raw_rows AS @split_rows
SELECT * FROM @engineered_rows
