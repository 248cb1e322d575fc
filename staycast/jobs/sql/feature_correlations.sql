WITH listed AS (
    FROM @group_columns WHERE data_type IN ('bigint', 'double') AND column_name NOT IN ('bookingid', 'canceled')
), numbers AS @prepared_numbers, measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM numbers AS a JOIN numbers AS b ON a.row_pos = b.row_pos AND a.column_name < b.column_name
    GROUP BY ALL
)
SELECT group_name, column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT group_name, a.column_name AS column_a, b.column_name AS column_b
      FROM listed AS a JOIN listed AS b USING (group_name)
      WHERE a.column_name < b.column_name)
LEFT JOIN measured USING (column_a, column_b)
