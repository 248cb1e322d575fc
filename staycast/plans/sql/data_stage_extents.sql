-- The size and id range of every slice of the data stages.
WITH clean AS (
    SELECT * EXCLUDE (row_pos, slice) FROM @split_rows ANTI JOIN @broken_rules USING (row_pos)
), sliced AS (
    WITH unsplit_rows AS (FROM clean) SELECT slice, bookingid FROM @arrival_split
), staged AS (
    SELECT 'clean' AS stage, 'all' AS slice, bookingid FROM clean
    UNION ALL SELECT unnest(['split', 'features']), * FROM sliced
    UNION ALL SELECT 'targets', * FROM sliced JOIN sliced AS labels USING (slice, bookingid)
    UNION ALL SELECT 'clean', 'all', NULL
    UNION ALL SELECT unnest(['split', 'features', 'targets']), slice, NULL FROM @slice_names
)
SELECT stage, slice, count(bookingid) AS row_count, min(bookingid) AS min_bookingid, max(bookingid) AS max_bookingid
FROM staged
GROUP BY ALL
