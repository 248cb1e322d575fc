WITH cells AS (
    FROM (SELECT slice, COLUMNS(* EXCLUDE (row_pos, slice, bookingid, canceled))::DOUBLE FROM @model_input_rows)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (slice))))
), scales AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts,
           sorted[1] AS low, sorted[-1] AS high
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE slice = 'train' GROUP BY ALL)
), bins AS (
    SELECT slice, feature, bin, count(*) AS n, count(*) FILTER (value NOT BETWEEN low AND high) AS outside,
           count(*) / sum(count(*)) OVER (PARTITION BY slice, feature) AS share
    FROM (SELECT *, len([cut FOR cut IN cuts IF cut < value]) AS bin FROM cells JOIN scales USING (feature))
    GROUP BY slice, feature, bin
)
SELECT slice, feature, sum(n)::BIGINT AS row_count, sum(outside)::BIGINT AS outside_count,
       sum((greatest(share, 1e-4) - greatest(p, 1e-4)) * ln(greatest(share, 1e-4) / greatest(p, 1e-4))) AS psi
FROM (FROM bins WHERE slice != 'train')
FULL JOIN (SELECT unnest(['val', 'test']) AS slice, feature, bin, share AS p FROM bins WHERE bins.slice = 'train')
USING (slice, feature, bin)
GROUP BY slice, feature
HAVING row_count > 0
