SELECT * EXCLUDE (suite, rule_kind), bool_and(success) OVER (PARTITION BY slice) AS slice_passed
FROM @prepared_slice_results
