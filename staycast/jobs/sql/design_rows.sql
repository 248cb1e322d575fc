-- The model rows that have every plain candidate.
SELECT row_pos, slice, bookingid, canceled, arrivaltimeofday
FROM @prepared_rows
SEMI JOIN @model_input_rows USING (row_pos)
LEFT JOIN (SELECT row_pos, count(*) AS filled
           FROM @prepared_numbers JOIN @plain_candidates ON feature = column_name GROUP BY ALL) USING (row_pos)
WHERE coalesce(filled, 0) = (SELECT count(*) FROM @plain_candidates)
