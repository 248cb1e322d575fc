SELECT model_name, model_family, count(*) AS run_count, arg_min(run_id, run_rank) AS best_run_id,
       max(f1_score_test) AS best_f1, min(run_rank) = min(min(run_rank)) OVER (PARTITION BY model_name) AS is_winner
FROM @run_leaderboard
WHERE model_family IS NOT NULL AND f1_score_test > 0
GROUP BY model_name, model_family
