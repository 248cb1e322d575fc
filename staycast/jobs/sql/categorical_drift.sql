WITH compared_rows AS (
    SELECT *, date_trunc('month', arrivaltime)::DATE AS period FROM @prepared_rows WHERE period != DATE '2016-01-01'
)
SELECT * RENAME (period AS month_start, period_count AS month_count) FROM @category_shifts
