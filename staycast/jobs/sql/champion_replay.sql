-- The decisions made one run after the other.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT run_id, model_name, job_kind, f1_score_test AS f1,
           row_number() OVER (PARTITION BY model_name ORDER BY ended_at, run_id) AS turn
    FROM @model_runs
    WHERE f1_score_test IS NOT NULL
), replay AS (
    SELECT turn, run_id, model_name, f1, if(job_kind = 'training', 'installed', 'promoted') AS decision,
           NULL::DOUBLE AS previous_f1, run_id AS champion_run_id, f1 AS champion_f1
    FROM turns WHERE turn = 1
    UNION ALL
    SELECT turns.turn, turns.run_id, turns.model_name, turns.f1,
           CASE WHEN job_kind = 'training' THEN 'installed' WHEN turns.f1 > champion_f1 THEN 'promoted'
                ELSE 'unchanged' END AS outcome,
           champion_f1, if(outcome = 'unchanged', champion_run_id, turns.run_id),
           if(outcome = 'unchanged', champion_f1, turns.f1)
    FROM replay JOIN turns ON turns.model_name = replay.model_name AND turns.turn = replay.turn + 1
)
SELECT * FROM replay
