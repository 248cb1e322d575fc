-- By the rank-sum formula, with tied scores sharing their mean rank.
SELECT version_id, sum(canceled)::BIGINT AS positives, sum(1 - canceled)::BIGINT AS negatives,
       (sum(canceled * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY version_id ORDER BY score)
              + (count(*) OVER (PARTITION BY version_id, score) - 1) / 2 AS mean_rank
    FROM @labeled_predictions WHERE score BETWEEN 0 AND 1
)
GROUP BY version_id
