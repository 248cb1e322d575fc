SELECT rule_id, row_number() OVER (PARTITION BY rule_id ORDER BY row_count DESC, bad_value) AS value_rank,
       column_name, bad_value, row_count
FROM (
    SELECT rule_id, column_name, text::DOUBLE + 0 AS bad_value, count(*) AS row_count
    FROM quality_rules JOIN @booking_cells USING (column_name)
    WHERE suite IN ('raw', 'label', 'audit') AND @offends_rule
    GROUP BY ALL
)
QUALIFY value_rank <= 20
