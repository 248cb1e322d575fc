-- All bookings with their position and slice.
WITH unsplit_rows AS @booking_rows
SELECT * FROM @arrival_split
