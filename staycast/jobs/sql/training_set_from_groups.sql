WITH listed AS (
    SELECT list(column_name) AS names FROM feature_columns
    WHERE group_name IN ('arrival_features', 'guest_features', 'booking_features', 'financial_features', 'target')
)
SELECT CASE WHEN alias(COLUMNS(*)) = 'bookingid' OR list_contains((FROM listed), alias(COLUMNS(*))) THEN COLUMNS(*) END
FROM (SELECT * EXCLUDE (row_pos, slice, hour, minute, canceled), canceled FROM @keyed_slice_rows WHERE slice = 'train')
