-- The raw and label rules that each offending row breaks.
SELECT row_pos, list(rule_id ORDER BY rule_id) AS broken_rule_ids
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, if(text = '-0.0', '0.0', text)) AS n FROM @booking_cells)
JOIN quality_rules USING (column_name)
WHERE suite IN ('raw', 'label')
  AND CASE rule_kind WHEN 'not_be_null' THEN text IS NULL
                     WHEN 'be_unique' THEN text IS NOT NULL AND n > 1
                     ELSE @offends_rule END
GROUP BY row_pos
