SELECT file_name,
       [CASE name WHEN '%paidinadvance' THEN 'percent_paid_in_advance'
                  WHEN 'countryoforiginavgincomeeuros (year-2)' THEN 'country_income_euros_y2'
                  WHEN 'countryoforiginavgincomeeuros (year-1)' THEN 'country_income_euros_y1'
                  WHEN 'countryoforiginhdi (year-1)' THEN 'country_hdi_y1' ELSE name END
        FOR name IN [lower(regexp_replace(field, '^ +| +$', '', 'g')) FOR field IN fields]] AS names
FROM @export_records
WHERE is_header
