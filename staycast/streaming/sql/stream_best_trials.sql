SELECT run_id, count(*) AS trial_count, max(f1) AS best_f1,
       first(logged_at ORDER BY f1 DESC, logged_at) AS best_logged_at, max(logged_at) AS last_logged_at
FROM @tuning_trials
GROUP BY run_id
