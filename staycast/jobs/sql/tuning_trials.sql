SELECT DISTINCT run_id, logged_at, step_no, metric_value AS f1
FROM run_metrics
WHERE metric_key = 'val_f1_score' AND isfinite(metric_value)
