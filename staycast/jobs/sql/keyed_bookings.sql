-- The row that stands for each booking id in the whole table.
FROM @prepared_rows
QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY arrivaltime DESC NULLS LAST, row_pos DESC) = 1
