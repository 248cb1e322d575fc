SELECT DISTINCT * FROM (
    SELECT run_id, 'param' AS entry_kind, param_key AS entry_key, param_value AS text_value FROM run_params
    UNION ALL BY NAME
    SELECT run_id, 'tag' AS entry_kind, tag.tag_key AS entry_key, tag.tag_value AS text_value
    FROM (SELECT run_id, unnest(run_tags) AS tag FROM tracking_runs)
    UNION ALL BY NAME
    SELECT run_id, 'metric' AS entry_kind, metric_key AS entry_key,
           CASE WHEN isfinite(metric_value) THEN metric_value END AS number_value, logged_at, step_no
    FROM run_metrics
)
WHERE entry_key IS NOT NULL AND run_id IN (SELECT run_id FROM tracking_runs)
