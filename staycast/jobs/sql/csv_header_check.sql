WITH headers AS (
    SELECT file_name, coalesce(names, []) AS names,
           (SELECT list(column_name ORDER BY place) FROM @booking_columns) AS expected
    FROM @export_headers
), lines AS (
    SELECT file_name, count(*) - 1 AS data_lines,
           count(*) FILTER (NOT is_header AND len(fields) IS DISTINCT FROM len(names)) AS misfit_lines
    FROM @export_records JOIN headers USING (file_name)
    GROUP BY ALL
)
SELECT file_name, len(names) AS column_count, names = expected AS order_ok,
       list_sort([name FOR name IN expected IF NOT list_contains(names, name)]) AS missing_columns,
       list_sort([name FOR name IN list_distinct(names) IF NOT list_contains(expected, name)]) AS extra_columns,
       list_sort([name FOR name IN list_distinct(names) IF list_histogram(names)[name] > 1]) AS colliding_columns,
       data_lines, misfit_lines
FROM headers JOIN lines USING (file_name)
