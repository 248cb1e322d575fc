SELECT column_name,
       if(low = high, 0, least(floor((20 * (value - low)) / (high - low)), 19))::BIGINT::VARCHAR AS bucket,
       low, high, count(*) AS row_count
FROM (
    SELECT *, min(value) OVER same_column AS low, max(value) OVER same_column AS high
    FROM @prepared_numbers
    WHERE column_name != 'bookingid'
    WINDOW same_column AS (PARTITION BY column_name)
)
GROUP BY ALL
UNION ALL
SELECT 'arrivaltimeofday', arrivaltimeofday, NULL, NULL, count(*)
FROM @prepared_rows
WHERE arrivaltimeofday IS NOT NULL
GROUP BY arrivaltimeofday
