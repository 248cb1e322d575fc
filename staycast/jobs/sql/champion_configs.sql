SELECT model_name, version_no, run_id, model_family, coalesce(settings, []) AS settings
FROM @registered_champions
LEFT JOIN (SELECT run_id, model_family FROM tracking_runs) USING (run_id)
LEFT JOIN (SELECT run_id, list(param_key || '=' || param_value ORDER BY param_key) AS settings
           FROM (SELECT DISTINCT * FROM run_params) GROUP BY ALL) USING (run_id)
