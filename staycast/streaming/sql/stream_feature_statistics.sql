SELECT month_start, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT date_trunc('month', arrivaltime)::DATE AS month_start,
             COLUMNS(['arrivalmonth', 'totalstaydays', 'bookingtoarrivaldays', 'specialrequests',
                 'confirmationtoarrivaldays', 'dailyrateeuros', 'dailyrateusd', 'country_income_euros_y2',
                 'country_income_euros_y1', 'country_hdi_y1', 'arrivalweeknumber', 'arrivaldayofmonth', 'arrivalhour',
                 'weekdaystays'])::DOUBLE
      FROM @prepared_updates WHERE arrivaltime IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (month_start))))
GROUP BY ALL
