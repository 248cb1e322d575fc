-- Total variation and stability index of each period in compared_rows against the bookings of January 2016.
WITH counts AS (
    SELECT period, column_name, category, count(*) AS n, sum(count(*)) OVER (PARTITION BY period, column_name) AS size
    FROM (SELECT period, COLUMNS(['arrivaltimeofday', 'firsttimeguest', 'affiliatedcustomer', 'partofgroup',
                                  'isrepeatguest', 'onlinereservation'])::VARCHAR
          FROM (FROM compared_rows
                UNION ALL BY NAME
                FROM @prepared_rows WHERE date_trunc('month', arrivaltime) = DATE '2016-01-01'))
    UNPIVOT (category FOR column_name IN (COLUMNS(* EXCLUDE (period))))
    GROUP BY period, column_name, category
), expected AS (
    SELECT other.period, column_name, category, n / size AS p, size AS baseline_size
    FROM counts JOIN (SELECT DISTINCT period, column_name FROM counts) AS other USING (column_name)
    WHERE counts.period IS NULL AND other.period IS NOT NULL
)
SELECT period, column_name, max(baseline_size)::BIGINT AS reference_count, max(size)::BIGINT AS period_count,
       sum(abs(coalesce(q, 0) - coalesce(p, 0))) / 2 AS total_variation,
       sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4))) AS psi,
       round(total_variation, 9) > 0.1 AS drifted
FROM expected
FULL JOIN (SELECT *, n / size AS q FROM counts WHERE period IS NOT NULL) USING (period, column_name, category)
GROUP BY period, column_name
HAVING reference_count > 0
