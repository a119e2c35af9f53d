WITH complete AS (
    SELECT * FROM ${labelled_scores}
    WHERE scorer IN ('alpha', 'beta', 'gamma')
    QUALIFY count(*) OVER (PARTITION BY case_id) = 3
),
blends AS (
    SELECT unnest(['alpha', 'beta', 'gamma', 'alpha+beta', 'alpha+gamma', 'beta+gamma',
                   'alpha+beta+gamma']) AS blend
),
blended AS (
    SELECT blend AS scorer, case_id, week_num, target, round(avg(preds), 9) AS preds
    FROM (SELECT blend, unnest(string_split(blend, '+')) AS member FROM blends)
    JOIN complete ON complete.scorer = member
    GROUP BY blend, case_id, week_num, target
),
pooled AS (WITH scored AS (SELECT *, 0 AS part FROM blended) SELECT * FROM ${auc_per_part}),
weekly AS (
    WITH scored AS (SELECT *, week_num AS part FROM blended) SELECT * FROM ${stability_over_parts}
)
SELECT blend, coalesce(n_cases, 0) AS n_cases, auc, stability
FROM blends LEFT JOIN pooled ON pooled.scorer = blend LEFT JOIN weekly ON weekly.scorer = blend
