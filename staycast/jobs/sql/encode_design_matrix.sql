SELECT row_pos, slice, bookingid, canceled, coalesce(feature_values, []) AS feature_values
FROM @design_rows
LEFT JOIN (SELECT row_pos, list(value ORDER BY candidate_no, feature) AS feature_values
           FROM @design_cells GROUP BY ALL) USING (row_pos)
