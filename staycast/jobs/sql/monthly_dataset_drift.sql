SELECT month_start::TIMESTAMP AS window_begin, month_start + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS window_end,
       row_count, count(drifted) AS tested_columns, count(*) FILTER (drifted) AS drifted_columns,
       drifted_columns / nullif(tested_columns, 0) AS drift_share, coalesce(drift_share >= 0.5, false) AS dataset_drift
FROM (SELECT date_trunc('month', arrivaltime)::DATE AS month_start, count(*) AS row_count
      FROM @prepared_rows WHERE month_start != DATE '2016-01-01' GROUP BY ALL)
LEFT JOIN (FROM @numeric_drift UNION ALL BY NAME FROM @categorical_drift) USING (month_start)
GROUP BY month_start, row_count
