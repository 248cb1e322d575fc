SELECT *, lag(f1) OVER (PARTITION BY run_id ORDER BY trial_no) AS previous_best,
       100 * (f1 - previous_best) / f1 AS improvement_percent
FROM (
    SELECT run_id, row_number() OVER earlier - 1 AS trial_no, logged_at, f1
    FROM @tuning_trials
    WINDOW earlier AS (PARTITION BY run_id ORDER BY logged_at, step_no, f1
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY f1 > greatest(max(f1) OVER earlier, 0)
)
