WITH sizes AS (
    SELECT coalesce(b, 0) AS b, coalesce(o, 0) AS o
    FROM (SELECT bookingid, count(*) AS b FROM bookings GROUP BY ALL)
    FULL JOIN (SELECT bookingid, count(*) AS o FROM booking_outcomes GROUP BY ALL) USING (bookingid)
)
SELECT CASE WHEN b = 0 THEN 'no_booking' WHEN o = 0 THEN 'no_outcome' WHEN b > 1 AND o > 1 THEN 'many_to_many'
            WHEN b > 1 THEN 'many_bookings' WHEN o > 1 THEN 'many_outcomes' ELSE 'one_to_one' END AS match_kind,
       count(*) AS id_count, sum(b)::BIGINT AS booking_rows, sum(o)::BIGINT AS outcome_rows,
       sum(b * o)::BIGINT AS joined_rows
FROM sizes
GROUP BY ALL
