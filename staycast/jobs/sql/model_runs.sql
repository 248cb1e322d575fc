WITH final AS (
    FROM run_metrics
    WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_key
                               ORDER BY logged_at DESC, step_no DESC, metric_value DESC) = 1
)
SELECT run_id, model_name, model_family, job_kind, ended_at,
       max(metric_value) FILTER (metric_key = 'accuracy_train') AS accuracy_train,
       max(metric_value) FILTER (metric_key = 'accuracy_test') AS accuracy_test,
       max(metric_value) FILTER (metric_key = 'f1_score_train') AS f1_score_train,
       max(metric_value) FILTER (metric_key = 'f1_score_test') AS f1_score_test,
       max(metric_value) FILTER (metric_key = 'recall_test') AS recall_test,
       max(metric_value) FILTER (metric_key = 'precision_test') AS precision_test
FROM tracking_runs LEFT JOIN final USING (run_id)
WHERE run_status = 'FINISHED' AND job_kind IN ('training', 'tuning') AND model_name IS NOT NULL AND ended_at IS NOT NULL
GROUP BY ALL
