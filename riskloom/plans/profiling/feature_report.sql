WITH alpha AS (SELECT case_id, preds FROM ${clean_scores} WHERE scorer = 'alpha')
SELECT column_name AS feature,
       (SELECT max(weight) FROM feature_list listed
        WHERE listed.feature = column_name AND isfinite(weight)) AS weight,
       CASE WHEN count(DISTINCT num_value) FILTER (preds IS NOT NULL) > 1
             AND count(DISTINCT preds) FILTER (is_filled) > 1
            THEN corr(num_value, preds) END AS correlation,
       avg(is_filled::INT) AS filled_share
FROM ${static_cells} LEFT JOIN alpha USING (case_id)
WHERE is_labelled AND kind = 'number'
GROUP BY column_name
