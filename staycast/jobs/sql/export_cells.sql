-- Every value of the data lines that fit their header, as text and as a number.
SELECT *, CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM (
    SELECT file_name, line_no, names, generate_subscripts(fields, 1) AS column_no, unnest(names) AS column_name,
           regexp_replace(unnest(fields), '^ +| +$', '', 'g') AS text
    FROM @export_records JOIN @export_headers USING (file_name)
    WHERE NOT is_header AND len(fields) = len(names)
)
