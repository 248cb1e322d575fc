WITH scored_rows AS (SELECT *, row_pos AS row_key FROM @prepared_rows)
SELECT bookingid, arrivaltime, probability, y_pred FROM @forest_predictions
