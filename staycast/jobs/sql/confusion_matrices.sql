WITH labeled AS @labeled_predictions
SELECT version_id, canceled, y_pred, count(prediction_id) AS row_count
FROM (SELECT DISTINCT version_id, unnest([0, 0, 1, 1])::BIGINT AS canceled, unnest([0, 1, 0, 1])::BIGINT AS y_pred
      FROM labeled)
LEFT JOIN labeled USING (version_id, canceled, y_pred)
GROUP BY ALL
