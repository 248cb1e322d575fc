SELECT * EXCLUDE (slice, rule_kind),
       100 * missing_count / nullif(element_count, 0) AS missing_percent,
       100 * unexpected_count / nullif(element_count - if(rule_kind = 'not_be_null', 0, missing_count), 0)
           AS unexpected_percent,
       100 * unexpected_count / nullif(element_count, 0) AS unexpected_percent_total
FROM @whole_table_results
WHERE suite != 'audit'
