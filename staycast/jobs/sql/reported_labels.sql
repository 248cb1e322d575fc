SELECT * FROM booking_outcomes
WHERE canceled IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY reported_at DESC, canceled DESC) = 1
