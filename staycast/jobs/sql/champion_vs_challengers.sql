WITH last_word AS (
    FROM @labeled_predictions
    QUALIFY row_number() OVER (PARTITION BY version_id, bookingid ORDER BY scored_at DESC, prediction_id DESC) = 1
), shared AS (
    SELECT a.version_id AS champion_id, b.version_id AS challenger_id, a.canceled,
           a.y_pred AS champion, b.y_pred AS challenger
    FROM last_word AS a JOIN last_word AS b USING (bookingid)
)
SELECT challenger_id, model_name, champion_id, count(canceled) AS shared_bookings,
       count(*) FILTER (champion != challenger) AS disagreements,
       coalesce(2 * sum(canceled * champion) / nullif(sum(canceled + champion), 0), 0) AS champion_f1,
       coalesce(2 * sum(canceled * challenger) / nullif(sum(canceled + challenger), 0), 0) AS challenger_f1,
       challenger_f1 > champion_f1 AS promote
FROM (SELECT model_name, other.version_id AS challenger_id, best.version_id AS champion_id
      FROM model_versions AS other JOIN @registered_champions AS best USING (model_name))
LEFT JOIN shared USING (champion_id, challenger_id)
WHERE challenger_id != champion_id
GROUP BY challenger_id, model_name, champion_id
