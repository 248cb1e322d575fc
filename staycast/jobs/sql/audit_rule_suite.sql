SELECT * EXCLUDE (slice, suite, rule_kind) FROM @whole_table_results WHERE suite = 'audit'
