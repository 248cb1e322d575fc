WITH params AS (SELECT DISTINCT * FROM run_params), ballots AS (
    SELECT run_id, flatten(list(regexp_extract_all(param_value, '''([^'']*)''', 1) ORDER BY list_no)) AS ballot
    FROM (SELECT *, list_position(['rfe_selected', 'mutual_info_selected', 'feature_importance_selected'], param_key)
                    AS list_no
          FROM params)
    WHERE list_no IS NOT NULL
    GROUP BY run_id
), counted AS (
    SELECT run_id, feature, count(*) AS votes, min(place) AS first_place
    FROM (SELECT run_id, unnest(ballot) AS feature, generate_subscripts(ballot, 1) AS place FROM ballots)
    GROUP BY ALL
)
SELECT counted.*, row_number() OVER (PARTITION BY run_id ORDER BY votes DESC, first_place) AS vote_rank,
       vote_rank <= coalesce(try_cast(param_value AS BIGINT), 10) AS selected
FROM counted
LEFT JOIN (FROM params WHERE param_key = 'n_features' AND regexp_full_match(param_value, '[0-9]{1,9}')) USING (run_id)
