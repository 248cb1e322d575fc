-- One row per non-null number in the prepared bookings.
FROM (SELECT row_pos, slice, canceled, arrivaltime,
             COLUMNS(* EXCLUDE (row_pos, slice, canceled, arrivaltime, arrivaltimeofday))::DOUBLE
      FROM @prepared_rows)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, slice, canceled, arrivaltime))))
