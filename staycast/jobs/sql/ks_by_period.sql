-- The Kolmogorov-Smirnov distance from January 2016 for each period in timed_numbers.
WITH tested AS (
    SELECT if(date_trunc('month', arrivaltime) = DATE '2016-01-01', NULL, period) AS period, column_name, value,
           count(*) AS n
    FROM timed_numbers
    WHERE arrivaltime IS NOT NULL AND column_name NOT IN (
        'bookingid', 'hour', 'minute', 'arrivalyear', 'arrivalmonth', 'arrivalweeknumber', 'arrivaldayofmonth',
        'firsttimeguest', 'affiliatedcustomer', 'partofgroup', 'isrepeatguest', 'onlinereservation')
    GROUP BY ALL
), pooled AS (
    SELECT period, column_name, value, 0 AS in_baseline, n AS in_period FROM tested WHERE period IS NOT NULL
    UNION ALL
    SELECT other.period, column_name, value, n, 0
    FROM tested JOIN (SELECT DISTINCT period, column_name FROM tested) AS other USING (column_name)
    WHERE tested.period IS NULL AND other.period IS NOT NULL
), gaps AS (
    SELECT *, abs(sum(in_baseline) OVER up_to / sum(in_baseline) OVER whole
                  - sum(in_period) OVER up_to / sum(in_period) OVER whole) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY period, column_name), up_to AS (PARTITION BY period, column_name ORDER BY value)
)
SELECT period, column_name, sum(in_baseline)::BIGINT AS n, sum(in_period)::BIGINT AS m, max(gap) AS distance
FROM gaps
GROUP BY ALL
HAVING n > 0
