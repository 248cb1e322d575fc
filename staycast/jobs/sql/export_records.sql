-- Every export line with its fields, which are null if its quoting is broken.
SELECT file_name, line_no, is_header,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
FROM (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line
    FROM booking_lines
)
