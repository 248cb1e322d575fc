-- The raw, label and audit suites over all bookings.
WITH checked_rows AS (SELECT *, 'all' AS slice FROM bookings),
     checked_slices AS (SELECT 'all' AS slice),
     suite_columns AS (SELECT unnest(['raw', 'label', 'audit']) AS suite, * FROM @booking_columns)
SELECT * FROM @rule_results
