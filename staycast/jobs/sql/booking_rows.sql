-- The bookings with NaN as null.
SELECT CASE WHEN NOT isnan(COLUMNS(*)) THEN COLUMNS(*) END FROM bookings
