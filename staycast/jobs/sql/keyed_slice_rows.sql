-- The row that a slice's feature groups keep for each booking id.
FROM @prepared_rows
QUALIFY row_number() OVER (PARTITION BY slice, bookingid ORDER BY arrivaltime DESC NULLS LAST, row_pos DESC) = 1
