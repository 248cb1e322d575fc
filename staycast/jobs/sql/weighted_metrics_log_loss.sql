SELECT version_id, tp + fp + fn + tn AS row_count,
       ((tp + fn) * precision + (tn + fp) * tn / greatest(tn + fn, 1)) / row_count AS weighted_precision,
       ((tp + fn) * recall + (tn + fp) * tn / greatest(tn + fp, 1)) / row_count AS weighted_recall,
       ((tp + fn) * f1 + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / row_count AS weighted_f1,
       coalesce(scored, 0) AS scored_count, log_loss
FROM @classification_metrics
LEFT JOIN (
    SELECT version_id, count(*) AS scored, avg(-ln(greatest(if(canceled = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM @labeled_predictions WHERE score BETWEEN 0 AND 1 GROUP BY ALL
) USING (version_id)
