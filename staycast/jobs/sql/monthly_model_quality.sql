WITH months AS (
    SELECT log.version_id, date_trunc('month', log.scored_at)::DATE AS month_start, count(*) AS served,
           count(canceled) AS labeled, avg(known.y_pred) AS predicted_rate, avg(canceled) AS actual_rate,
           2 * sum(canceled * known.y_pred) / greatest(sum(canceled + known.y_pred), 1) AS f1
    FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log) AS log
    LEFT JOIN @labeled_predictions AS known USING (prediction_id)
    GROUP BY ALL
)
SELECT this.*, previous.f1 AS previous_f1
FROM months AS this
LEFT JOIN months AS previous
    ON previous.version_id = this.version_id AND previous.month_start + INTERVAL 1 MONTH = this.month_start
