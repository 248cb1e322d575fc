WITH merged AS (
    SELECT model_name, version_no, run_id, created_at, version_alias, false AS is_new FROM model_versions
    UNION ALL
    SELECT model_name,
           coalesce((SELECT max(version_no) FROM model_versions WHERE model_name = runs.model_name), 0)
               + row_number() OVER (PARTITION BY model_name ORDER BY ended_at, run_id),
           run_id, ended_at, NULL, true
    FROM @model_runs AS runs ANTI JOIN model_versions USING (model_name, run_id)
), crowned AS (
    SELECT model_name, max(version_no) AS champion_no
    FROM merged
    JOIN (SELECT model_name, arg_max(champion_run_id, turn) AS run_id FROM @champion_replay GROUP BY ALL)
    USING (model_name, run_id)
    GROUP BY ALL
)
SELECT merged.* REPLACE (CASE WHEN champion_no IS NULL THEN version_alias WHEN version_no = champion_no THEN 'champion'
                              ELSE nullif(version_alias, 'champion') END AS version_alias)
FROM merged LEFT JOIN crowned USING (model_name)
