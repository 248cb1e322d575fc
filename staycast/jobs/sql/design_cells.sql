-- One row per design row and candidate. Indicators have candidate_no 0.
WITH design AS @design_rows
SELECT row_pos, design.slice, design.canceled, feature, candidate_no, value
FROM design JOIN @prepared_numbers USING (row_pos) JOIN @plain_candidates ON feature = column_name
UNION ALL
SELECT row_pos, slice, canceled, 'arrivaltimeofday_' || category, 0, if(arrivaltimeofday = category, 1, 0)
FROM (SELECT *, unnest((SELECT list(DISTINCT arrivaltimeofday) FROM design WHERE slice = 'train')) AS category
      FROM design)
WHERE category IS NOT NULL
