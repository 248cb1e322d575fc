SELECT bookingid, update_id, changed_at, arrivaltime, arrivalyear, arrivalmonth, arrivalweeknumber, arrivaldayofmonth,
       arrivalhour, weekendstays, weekdaystays, totalstaydays, arrivaltimeofday
FROM @prepared_updates
QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY changed_at DESC, update_id DESC) = 1
