SELECT 'train_' || group_name AS table_name, column_name, place AS column_place, data_type, description,
       column_name = 'bookingid' AS is_primary_key, column_name = 'arrivaltime' AS is_event_time, value_count
FROM @group_columns
JOIN (FROM (SELECT count(COLUMNS(*)) FROM @keyed_slice_rows WHERE slice = 'train')
      UNPIVOT (value_count FOR column_name IN (COLUMNS(*)))) USING (column_name)
