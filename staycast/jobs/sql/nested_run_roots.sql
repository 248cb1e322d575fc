WITH RECURSIVE descent AS (
    SELECT run_id, run_id AS root_run_id, 0::BIGINT AS depth, run_status
    FROM tracking_runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM tracking_runs)
    UNION ALL
    SELECT child.run_id, root_run_id, depth + 1, child.run_status
    FROM descent JOIN tracking_runs AS child ON child.parent_run_id = descent.run_id
)
SELECT run_id, root_run_id, depth, tree_runs, tree_failures
FROM tracking_runs
LEFT JOIN descent USING (run_id)
LEFT JOIN (SELECT root_run_id, count(*) AS tree_runs, count(*) FILTER (run_status = 'FAILED') AS tree_failures
           FROM descent GROUP BY ALL) USING (root_run_id)
