WITH times AS (
    SELECT run_id, param_key, regexp_replace(param_value, '^ +| +$', '', 'g') AS text,
           CASE WHEN len(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR = text
                THEN try_cast(text AS TIMESTAMP) END AS time
    FROM run_params
    WHERE param_key IN ('begin', 'end')
)
SELECT run_id, window_begin, window_end, count(arrivaltime) AS row_count,
       avg(canceled) FILTER (canceled IN (0, 1)) AS cancel_rate, avg(dailyrateeuros) AS mean_rate_euros
FROM (SELECT run_id, max(time) FILTER (param_key = 'begin') AS window_begin,
             max(time) FILTER (param_key = 'end') AS window_end
      FROM times GROUP BY ALL)
LEFT JOIN @prepared_rows ON arrivaltime BETWEEN window_begin AND window_end
GROUP BY ALL
