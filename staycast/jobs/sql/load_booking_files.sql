WITH records AS (
    SELECT file_name, line_no,
           map(list(column_name), list(number)) AS decimals,
           map(list(column_name), list(CASE WHEN number IS NOT NULL AND try_cast(text AS DECIMAL(38, 18)) % 1 = 0
                                            THEN try_cast(try_cast(text AS DECIMAL(38, 18)) AS BIGINT) END)) AS wholes
    FROM @export_cells
    WHERE len(list_distinct(names)) = len(names)
    GROUP BY ALL
)
SELECT file_name, line_no,
       wholes['bookingid'] AS bookingid,
       wholes['arrivalyear'] AS arrivalyear,
       wholes['arrivalmonth'] AS arrivalmonth,
       wholes['arrivalweeknumber'] AS arrivalweeknumber,
       wholes['arrivaldayofmonth'] AS arrivaldayofmonth,
       decimals['arrivalhour'] AS arrivalhour,
       wholes['weekendstays'] AS weekendstays,
       wholes['weekdaystays'] AS weekdaystays,
       wholes['adults'] AS adults,
       decimals['children'] AS children,
       wholes['babies'] AS babies,
       wholes['firsttimeguest'] AS firsttimeguest,
       wholes['affiliatedcustomer'] AS affiliatedcustomer,
       wholes['previousreservations'] AS previousreservations,
       wholes['previousstays'] AS previousstays,
       wholes['previouscancellations'] AS previouscancellations,
       wholes['daysuntilconfirmation'] AS daysuntilconfirmation,
       wholes['onlinereservation'] AS onlinereservation,
       wholes['bookingchanges'] AS bookingchanges,
       wholes['bookingtoarrivaldays'] AS bookingtoarrivaldays,
       wholes['parkingspacesbooked'] AS parkingspacesbooked,
       wholes['specialrequests'] AS specialrequests,
       wholes['partofgroup'] AS partofgroup,
       wholes['orderedmealsperday'] AS orderedmealsperday,
       wholes['floorreserved'] AS floorreserved,
       wholes['floorassigned'] AS floorassigned,
       decimals['dailyrateeuros'] AS dailyrateeuros,
       decimals['dailyrateusd'] AS dailyrateusd,
       decimals['percent_paid_in_advance'] AS percent_paid_in_advance,
       decimals['country_income_euros_y2'] AS country_income_euros_y2,
       decimals['country_income_euros_y1'] AS country_income_euros_y1,
       decimals['country_hdi_y1'] AS country_hdi_y1,
       wholes['companyreservation'] AS companyreservation,
       wholes['canceled'] AS canceled
FROM records
WHERE bookingid IS NOT NULL
