WITH worst AS (
    SELECT case_id, max(arrears) FILTER (isfinite(arrears)) AS arrears
    FROM (SELECT case_id, unnest([pmts_dpd_1073p, pmts_dpd_303p]) AS arrears FROM credit_bureau_a_2)
    GROUP BY case_id
),
scored AS (
    SELECT 'arrears' AS scorer, week_num AS part, target, coalesce(arrears, 0) AS preds
    FROM case_base LEFT JOIN worst USING (case_id)
    WHERE target IN (0, 1)
)
SELECT * EXCLUDE scorer FROM ${stability_over_parts}
