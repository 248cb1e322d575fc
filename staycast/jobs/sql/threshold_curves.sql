WITH points AS (
    SELECT DISTINCT version_id, score + 0 AS threshold,
           (sum(canceled) OVER at_least)::BIGINT AS tp, (sum(1 - canceled) OVER at_least)::BIGINT AS fp,
           sum(canceled) OVER whole AS p, sum(1 - canceled) OVER whole AS n
    FROM @labeled_predictions
    WHERE score BETWEEN 0 AND 1
    WINDOW whole AS (PARTITION BY version_id), at_least AS (PARTITION BY version_id ORDER BY score DESC)
)
SELECT version_id, threshold, tp, fp, tp / greatest(p, 1) AS recall, fp / greatest(n, 1) AS false_positive_rate,
       tp / (tp + fp) AS precision, 2 * tp / (tp + fp + p) AS f1,
       row_number() OVER (PARTITION BY version_id ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM points
