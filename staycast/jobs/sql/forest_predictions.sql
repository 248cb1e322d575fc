-- The rows of scored_rows with the saved forest's verdict.
SELECT *, (probability > 0.5)::BIGINT AS y_pred
FROM scored_rows
LEFT JOIN (SELECT row_key, avg(cancel_share) AS probability FROM @forest_visits WHERE is_leaf GROUP BY ALL)
USING (row_key)
