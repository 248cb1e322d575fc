WITH raw_rows AS @load_booking_files
SELECT file_name, count(line_no) AS accepted_rows, data_lines - accepted_rows AS rejected_lines,
       accepted_rows - count(arrivaltime) AS untimed_rows,
       min(arrivaltime) AS first_arrival, max(arrivaltime) AS last_arrival
FROM (SELECT file_name, count(*) - 1 AS data_lines FROM booking_lines GROUP BY ALL)
LEFT JOIN @engineered_rows USING (file_name)
GROUP BY file_name, data_lines
