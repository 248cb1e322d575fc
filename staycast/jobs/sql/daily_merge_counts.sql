WITH updates AS (
    SELECT update_id, bookingid, changed_at, received_at, count(*) AS copies FROM booking_updates GROUP BY ALL
), judged AS (
    SELECT this.*,
           CASE WHEN bool_or((earlier.changed_at, earlier.update_id) > (this.changed_at, this.update_id))
                     FILTER (earlier.update_id IS NOT NULL) THEN 'stale'
                WHEN count(earlier.update_id) = 0 AND this.bookingid NOT IN (SELECT bookingid FROM bookings)
                THEN 'inserted' ELSE 'updated' END AS effect
    FROM updates AS this
    LEFT JOIN updates AS earlier ON earlier.bookingid = this.bookingid
        AND (earlier.received_at, earlier.update_id) < (this.received_at, this.update_id)
    GROUP BY this.update_id, this.bookingid, this.changed_at, this.received_at, this.copies
)
SELECT received_at::DATE AS received_day, sum(copies)::BIGINT AS deliveries, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'stale') AS stale
FROM judged
GROUP BY ALL
