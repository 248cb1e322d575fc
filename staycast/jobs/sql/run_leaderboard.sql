SELECT * EXCLUDE (job_kind, ended_at),
       row_number() OVER (PARTITION BY model_name ORDER BY f1_score_test DESC NULLS LAST, ended_at, run_id) AS run_rank
FROM @model_runs
