SELECT row_pos, slice, bookingid, arrivalmonth, arrivaldayofmonth, arrivalhour, canceled FROM @split_rows
