-- Each booking update once, prepared.
WITH raw_rows AS (SELECT DISTINCT ON (update_id) * FROM booking_updates)
SELECT * FROM @engineered_rows
