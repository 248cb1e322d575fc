-- The rows of raw_rows, cleaned and with the engineered features.
WITH cleaned AS (
    SELECT * EXCLUDE (companyreservation) REPLACE (
        CASE WHEN isfinite(arrivalhour) THEN arrivalhour END AS arrivalhour,
        try_cast(trunc(children) AS BIGINT) AS children,
        CASE WHEN isfinite(dailyrateeuros) THEN dailyrateeuros END AS dailyrateeuros,
        CASE WHEN isfinite(dailyrateusd) THEN dailyrateusd END AS dailyrateusd,
        CASE WHEN isfinite(percent_paid_in_advance) THEN percent_paid_in_advance END AS percent_paid_in_advance,
        CASE WHEN isfinite(country_income_euros_y2) THEN country_income_euros_y2 END AS country_income_euros_y2,
        CASE WHEN isfinite(country_income_euros_y1) THEN country_income_euros_y1 END AS country_income_euros_y1,
        CASE WHEN isfinite(country_hdi_y1) THEN country_hdi_y1 END AS country_hdi_y1)
    FROM raw_rows
)
SELECT *,
       try(weekendstays + weekdaystays) AS totalstaydays,
       try(adults + children + babies) AS totalguests,
       children / if(totalguests = 0, 1, totalguests) AS childrenratio,
       babies / if(totalguests = 0, 1, totalguests) AS babiesratio,
       try_cast(trunc(arrivalhour) AS BIGINT) AS hour,
       round_even((arrivalhour - hour) * 60, 0)::BIGINT AS minute,
       CASE WHEN arrivalyear BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
            THEN try(make_timestamp(arrivalyear, arrivalmonth, arrivaldayofmonth, hour, minute, 0)) END AS arrivaltime,
       CASE WHEN arrivalhour < 0 THEN NULL WHEN arrivalhour < 6 THEN 'night' WHEN arrivalhour < 12 THEN 'morning'
            WHEN arrivalhour < 18 THEN 'afternoon' WHEN arrivalhour < 24 THEN 'evening' END AS arrivaltimeofday,
       try(bookingtoarrivaldays - daysuntilconfirmation) AS confirmationtoarrivaldays,
       if(previousreservations > 0, 1, 0)::BIGINT AS isrepeatguest,
       CASE WHEN isfinite(country_income_euros_y1 - country_income_euros_y2)
            THEN country_income_euros_y1 - country_income_euros_y2 END AS incomechange
FROM cleaned
