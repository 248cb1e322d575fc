WITH binned AS (
    SELECT feature, canceled, count(*) OVER whole AS n,
           if(count(DISTINCT value) OVER whole <= 20, value, 20 * (rank() OVER (whole ORDER BY value) - 1) // n) AS bin
    FROM @design_cells
    WHERE slice = 'train'
    WINDOW whole AS (PARTITION BY feature)
), terms AS (
    SELECT feature,
           p * ln(p / sum(p) OVER (PARTITION BY feature, bin) / sum(p) OVER (PARTITION BY feature, canceled)) AS term
    FROM (SELECT feature, canceled, bin, count(*) / max(n) AS p FROM binned GROUP BY ALL)
    UNION ALL
    SELECT feature, 0 FROM @plain_candidates
)
SELECT feature, sum(term) AS mutual_info,
       row_number() OVER (ORDER BY round(sum(term), 9) DESC, feature) AS feature_rank, feature_rank <= 14 AS selected
FROM terms
GROUP BY feature
