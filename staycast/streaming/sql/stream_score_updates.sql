WITH scored_rows AS (SELECT *, update_id AS row_key FROM @prepared_updates)
SELECT update_id, bookingid, changed_at, probability, y_pred FROM @forest_predictions
