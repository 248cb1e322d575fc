SELECT * FROM (
    SELECT row_pos, slice, bookingid, canceled, arrivalmonth, totalstaydays, bookingtoarrivaldays, specialrequests,
           confirmationtoarrivaldays, dailyrateeuros, dailyrateusd, country_income_euros_y2, country_income_euros_y1,
           country_hdi_y1, arrivalweeknumber, arrivaldayofmonth, arrivalhour, weekdaystays
    FROM @prepared_rows
)
WHERE canceled IN (0, 1) AND COLUMNS(*) IS NOT NULL
