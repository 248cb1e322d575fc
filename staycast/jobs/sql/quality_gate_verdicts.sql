WITH failures AS (
    SELECT slice, suite, count(*) AS failed, min(rule_id) AS rule_id, arg_min(result_name, rule_id) AS result_name
    FROM (FROM @raw_slice_results UNION ALL FROM @prepared_slice_results)
    WHERE NOT success
    GROUP BY ALL
), gates AS (
    SELECT *, coalesce(gate > min(gate) FILTER (failed > 0) OVER (PARTITION BY slice), false) AS skipped
    FROM (SELECT slice, unnest(['raw', 'label', 'prepared']) AS suite, unnest([1, 2, 3]) AS gate FROM @slice_names)
    LEFT JOIN failures USING (slice, suite)
)
SELECT slice, suite, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS verdict,
       if(skipped, NULL, coalesce(failed, 0)) AS failed_rules,
       if(skipped, NULL, rule_id) AS first_rule_id,
       if(skipped, NULL, result_name) AS first_result_name
FROM gates
