WITH labels AS (
    SELECT slice, count(row_pos) AS row_count, count(row_pos) - count(canceled) AS missing_count,
           count(*) FILTER (canceled NOT IN (0, 1)) AS unexpected_count, unexpected_count = 0 AS success
    FROM @slice_names LEFT JOIN @split_rows USING (slice)
    GROUP BY slice
)
SELECT * EXCLUDE (column_name) FROM labels JOIN @profile_numeric USING (slice) WHERE column_name = 'canceled'
