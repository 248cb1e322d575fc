SELECT bookingid, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       [name FOR name IN ['train', 'val', 'test'] IF list_contains(flatten(list(holders)), name)] AS slices,
       len(list_distinct(flatten(list(holders)))) > 1 AS leaks, count(DISTINCT canceled) > 1 AS label_conflict
FROM (SELECT * EXCLUDE (row_pos, slice), count(*) AS copies, list(slice) AS holders FROM @split_rows GROUP BY ALL)
GROUP BY bookingid
HAVING row_count > 1
