SELECT bookingid, arrivaltime, dailyrateeuros, dailyrateusd, percent_paid_in_advance, country_income_euros_y2,
       country_income_euros_y1, country_hdi_y1, incomechange, update_id
FROM (FROM @keyed_bookings UNION ALL BY NAME FROM @prepared_updates)
QUALIFY row_number() OVER (PARTITION BY bookingid ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
