-- Each rule of the suites in suite_columns, applied to each of checked_slices within checked_rows.
WITH cells AS (
    SELECT slice, column_name, CASE WHEN cell NOT IN ('nan', '-nan') THEN if(cell = '-0.0', '0.0', cell) END AS text,
           count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM checked_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (slice))))
    GROUP BY ALL
), layouts AS (
    SELECT suite, coalesce(list(column_name ORDER BY place) FILTER (column_name IS NOT NULL), []) AS names
    FROM suite_columns GROUP BY suite
), bound AS (
    SELECT *, column_type IN ('BIGINT', 'DOUBLE') AS is_numeric,
           CASE WHEN rule_kind IN ('match_ordered_list', 'column_count') THEN false
                WHEN column_type IS NULL THEN true
                WHEN rule_kind = 'be_between' THEN NOT is_numeric
                ELSE rule_kind NOT IN ('be_in_set', 'distinct_in_set', 'not_be_null', 'be_unique', 'be_of_type')
           END AS raised,
           CASE WHEN raised THEN false
                WHEN rule_kind = 'match_ordered_list' THEN names IS NOT DISTINCT FROM coalesce(value_set, [])
                WHEN rule_kind = 'column_count' THEN len(names) IS NOT DISTINCT FROM min_value
                WHEN rule_kind = 'be_of_type' THEN coalesce(
                    type_name || ' ' || column_type IN ('int64 BIGINT', 'float64 DOUBLE', 'float DOUBLE'), false)
           END AS verdict
    FROM quality_rules JOIN layouts USING (suite) LEFT JOIN suite_columns USING (suite, column_name)
), counted AS (
    SELECT slice, rule_id, sum(n) AS elements, sum(n) FILTER (text IS NULL) AS missing,
           sum(n) FILTER (CASE rule_kind WHEN 'not_be_null' THEN text IS NULL
                                         WHEN 'be_unique' THEN text IS NOT NULL AND n > 1
                                         ELSE @offends_rule END) AS unexpected
    FROM bound JOIN cells USING (column_name)
    WHERE verdict IS NULL
    GROUP BY ALL
)
SELECT slice, rule_id, suite, rule_kind, concat_ws('_', column_name, rule_kind) AS result_name,
       coalesce(verdict, unexpected IS NULL) AS success, raised,
       CASE WHEN verdict IS NULL THEN coalesce(elements, 0)::BIGINT END AS element_count,
       CASE WHEN verdict IS NULL THEN coalesce(missing, 0)::BIGINT END AS missing_count,
       CASE WHEN verdict IS NULL THEN coalesce(unexpected, 0)::BIGINT END AS unexpected_count
FROM (SELECT *, unnest((SELECT list(slice) FROM checked_slices)) AS slice FROM bound)
LEFT JOIN counted USING (slice, rule_id)
