SELECT version_id,
       count(*) FILTER (canceled = 1 AND y_pred = 1) AS tp, count(*) FILTER (canceled = 0 AND y_pred = 1) AS fp,
       count(*) FILTER (canceled = 1 AND y_pred = 0) AS fn, count(*) FILTER (canceled = 0 AND y_pred = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM @labeled_predictions
GROUP BY version_id
