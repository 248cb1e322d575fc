WITH prepared AS @prepared_rows
SELECT slice, bookingid, labels.canceled, features.arrivaltime
FROM prepared AS labels JOIN prepared AS features USING (slice, bookingid)
