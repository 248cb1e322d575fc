WITH cells AS (
    SELECT slice, is_prepared, row_pos, id, column_name, CASE WHEN cell NOT IN ('nan', '-nan') THEN cell END AS text,
           column_name NOT IN ('arrivaltime', 'arrivaltimeofday') AS is_numeric
    FROM (
        SELECT false AS is_prepared, *
        FROM (SELECT slice, row_pos, bookingid AS id, COLUMNS(* EXCLUDE (slice, row_pos))::VARCHAR FROM @split_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (slice, row_pos, id))))
        UNION ALL
        SELECT true, *
        FROM (SELECT slice, row_pos, bookingid AS id, COLUMNS(* EXCLUDE (slice, row_pos))::VARCHAR FROM @prepared_rows)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (slice, row_pos, id))))
    )
), offences AS (
    SELECT slice, rule_id, row_pos, id, text, is_numeric
    FROM quality_rules JOIN cells USING (column_name)
    WHERE suite IN ('raw', 'label', 'prepared') AND is_prepared = (suite = 'prepared')
    QUALIFY CASE rule_kind
        WHEN 'not_be_null' THEN text IS NULL
        WHEN 'be_unique' THEN count(text) OVER (PARTITION BY slice, rule_id, if(text = '-0.0', '0.0', text)) > 1
        ELSE @offends_rule END
), listed AS (
    SELECT slice, rule_id, is_numeric, list(id ORDER BY row_pos)[:20] AS ids, list(text ORDER BY row_pos)[:20] AS texts
    FROM offences GROUP BY ALL
)
SELECT slice, rule_id, suite, result_name, success, raised, unexpected_count,
       if(unexpected_count > 0, ids, []) AS offender_ids,
       if(unexpected_count > 0 AND is_numeric, try_cast(texts AS DOUBLE[]), []) AS bad_numbers,
       if(unexpected_count > 0 AND NOT is_numeric, texts, []) AS bad_texts
FROM (FROM @raw_slice_results UNION ALL FROM @prepared_slice_results) LEFT JOIN listed USING (slice, rule_id)
