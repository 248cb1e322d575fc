WITH scored_rows AS (SELECT *, row_pos AS row_key FROM @model_input_rows WHERE slice = 'train'),
impurities AS (
    SELECT tree_id, node_no, feature, 2 * sum(canceled) * sum(1 - canceled) / count(*) AS impurity
    FROM @forest_visits JOIN scored_rows USING (row_key)
    GROUP BY ALL
), gains AS (
    SELECT parent.tree_id, parent.feature, parent.impurity - sum(child.impurity) AS gain
    FROM impurities AS parent
    JOIN impurities AS child ON child.tree_id = parent.tree_id AND child.node_no // 2 = parent.node_no
    GROUP BY parent.tree_id, parent.node_no, parent.feature, parent.impurity
), shares AS (
    SELECT *, sum(gain) OVER (PARTITION BY tree_id) AS tree_gain FROM gains QUALIFY tree_gain > 1e-9
)
SELECT feature, coalesce(sum(gain / tree_gain) / (SELECT count(DISTINCT tree_id) FROM shares), 0) AS importance,
       row_number() OVER (ORDER BY round(coalesce(sum(gain / tree_gain), 0), 9) DESC, feature) AS feature_rank
FROM (SELECT column_name AS feature
      FROM (DESCRIBE SELECT * EXCLUDE (row_pos, slice, bookingid, canceled) FROM @model_input_rows))
LEFT JOIN shares USING (feature)
GROUP BY feature
