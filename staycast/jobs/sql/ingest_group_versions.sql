WITH ingests AS (
    SELECT DISTINCT slice, group_name, if(slice = 'test', group_name, 'history_' || group_name) AS table_name,
           if(slice = 'val' AND group_name = 'financial_features', 3, 2)::BIGINT AS group_version,
           CASE WHEN group_version = 3 THEN 'Revised' WHEN slice = 'test' THEN ''
                WHEN group_name = 'financial_features' THEN 'Rates' WHEN group_name = 'target' THEN 'Labels' ELSE ''
           END AS description
    FROM feature_columns, @slice_names
), kept AS (
    SELECT table_name, group_version, description, group_name, bookingid, max(arrivaltime) AS arrivaltime
    FROM ingests LEFT JOIN @prepared_rows USING (slice)
    GROUP BY ALL
)
SELECT table_name, group_version, description, coalesce(width, 0) AS column_count, count(bookingid) AS row_count,
       min(arrivaltime) AS first_arrival, max(arrivaltime) AS last_arrival
FROM kept LEFT JOIN (SELECT group_name, count(*) AS width FROM @group_columns GROUP BY ALL) USING (group_name)
GROUP BY ALL
