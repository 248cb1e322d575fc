WITH timed_numbers AS (SELECT *, date_trunc('month', arrivaltime)::DATE AS period FROM @prepared_numbers)
SELECT period AS month_start, column_name, n AS reference_count, m AS month_count, distance AS ks_distance,
       distance > 1.358 * sqrt((n + m) / (n * m)) AS drifted
FROM @ks_by_period
