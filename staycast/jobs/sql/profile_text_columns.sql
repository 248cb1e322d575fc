WITH cells AS (
    SELECT 'prepared' AS table_name, *
    FROM (SELECT arrivaltimeofday, arrivaltime::VARCHAR AS arrivaltime FROM @prepared_rows UNION ALL SELECT NULL, NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tracking_runs', *
    FROM (SELECT * EXCLUDE (started_at, ended_at, run_tags) FROM tracking_runs UNION ALL BY NAME SELECT NULL AS run_id)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count, count(value) AS unique_count,
       first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM (SELECT *, count(value) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
