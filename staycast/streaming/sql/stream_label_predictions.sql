SELECT DISTINCT prediction_id, reported_at, canceled, bookingid, version_id, y_pred, y_pred = canceled AS correct
FROM prediction_log JOIN booking_outcomes USING (bookingid)
WHERE y_pred IN (0, 1) AND canceled IN (0, 1) AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 45 DAY
