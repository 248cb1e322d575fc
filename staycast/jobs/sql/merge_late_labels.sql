SELECT bookingid, arrivaltime, coalesce(report.canceled, booking.canceled) AS canceled,
       CASE WHEN report.canceled IS NULL THEN 'unreported' WHEN report.canceled = booking.canceled THEN 'confirmed'
            ELSE 'changed' END AS label_state,
       reported_at
FROM @keyed_bookings AS booking LEFT JOIN @reported_labels AS report USING (bookingid)
