WITH unscaled AS (SELECT * FROM ${encoded_spec_cells} JOIN ${top_listed_names} USING (feature))
SELECT case_id, week_num, target, list(z ORDER BY column_name) AS features
FROM case_base JOIN ${z_scores} USING (case_id)
GROUP BY case_id, week_num, target
