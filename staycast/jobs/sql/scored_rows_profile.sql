WITH scored_rows AS (
    SELECT * EXCLUDE (canceled, arrivaltime, arrivaltimeofday) RENAME (row_pos AS row_key)
    FROM @prepared_rows WHERE slice = 'test'
), profiled_cells AS (
    FROM (SELECT slice, COLUMNS(* EXCLUDE (slice, row_key))::DOUBLE FROM @forest_predictions
          UNION ALL BY NAME SELECT 'test' AS slice)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (slice))))
), profiled_keys AS (SELECT DISTINCT slice, column_name FROM profiled_cells)
SELECT * EXCLUDE (slice) FROM @value_profile
