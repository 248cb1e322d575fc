-- Every node of the saved forest that each row of scored_rows passes, told apart by row_key.
WITH RECURSIVE inputs AS (
    FROM (SELECT row_key, COLUMNS(['arrivalmonth', 'totalstaydays', 'bookingtoarrivaldays', 'specialrequests',
              'confirmationtoarrivaldays', 'dailyrateeuros', 'dailyrateusd', 'country_income_euros_y2',
              'country_income_euros_y1', 'country_hdi_y1', 'arrivalweeknumber', 'arrivaldayofmonth', 'arrivalhour',
              'weekdaystays'])::DOUBLE
          FROM scored_rows)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_key))))
), nodes AS (
    SELECT *, (SELECT count(*) FROM forest_nodes AS child
               WHERE child.tree_id = parent.tree_id AND child.node_no // 2 = parent.node_no) < 2 AS is_leaf
    FROM forest_nodes AS parent
), visits AS (
    SELECT row_key, unnest((SELECT list(tree_id) FROM nodes WHERE node_no = 1)) AS tree_id, 1::BIGINT AS node_no
    FROM scored_rows
    UNION ALL
    SELECT row_key, tree_id, 2 * node_no + if(value <= threshold AND NOT isnan(threshold), 0, 1)
    FROM visits JOIN nodes USING (tree_id, node_no) LEFT JOIN inputs USING (row_key, feature)
    WHERE NOT is_leaf
)
SELECT * FROM visits JOIN nodes USING (tree_id, node_no)
