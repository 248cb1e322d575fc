-- The rows of unsplit_rows with their position in arrival order and their slice.
SELECT * EXCLUDE (n),
       CASE WHEN row_pos < n * 8 // 10 THEN 'train' WHEN row_pos < n * 9 // 10 THEN 'val' ELSE 'test' END AS slice
FROM (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY arrivalmonth, arrivaldayofmonth, arrivalhour, whole_row) - 1 AS row_pos
    FROM unsplit_rows AS whole_row
)
