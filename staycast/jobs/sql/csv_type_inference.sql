WITH counts AS (
    SELECT file_name, column_no, column_name, count(text) AS n, count(number) AS numeric_count,
           count(*) FILTER (text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')) AS missing_count,
           count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) AS integers
    FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
          FROM @export_headers)
    LEFT JOIN @export_cells USING (file_name, column_no, column_name)
    GROUP BY ALL
)
SELECT file_name, column_no, column_name,
       CASE WHEN n = 0 OR n > numeric_count + missing_count THEN 'object'
            WHEN integers = n THEN 'int64' ELSE 'float64' END AS inferred_type,
       missing_count, numeric_count, n - numeric_count - missing_count AS lost_count
FROM counts
