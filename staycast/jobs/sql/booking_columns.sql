SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE bookings)
