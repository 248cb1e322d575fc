SELECT * FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log) JOIN @reported_labels USING (bookingid)
WHERE y_pred IN (0, 1)
