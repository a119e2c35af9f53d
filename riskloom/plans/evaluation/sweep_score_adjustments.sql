WITH gated AS (
    SELECT alpha.*, gate.preds AS gate
    FROM ${labelled_scores} alpha
    LEFT JOIN ${clean_scores} gate ON gate.case_id = alpha.case_id AND gate.scorer = 'gate'
    WHERE alpha.scorer = 'alpha'
),
by_threshold AS (SELECT *, unnest([0.96851e0, 0.97701e0, 0.97711e0]) AS threshold FROM gated),
by_delta AS (SELECT *, unnest([0.07185e0, 0.07201e0, 0.07214e0]) AS delta FROM by_threshold),
by_floor AS (SELECT *, unnest([1e-4, 1e-5]) AS floor_value FROM by_delta),
scored AS (
    SELECT [threshold, delta, floor_value] AS scorer, week_num AS part, target,
           gate < threshold AS adjusted,
           CASE WHEN adjusted THEN greatest(preds - delta, floor_value) ELSE preds END AS preds
    FROM by_floor
)
SELECT scorer[1] AS threshold, scorer[2] AS delta, scorer[3] AS floor_value, n_adjusted, stability
FROM (SELECT scorer, count(*) FILTER (adjusted) AS n_adjusted FROM scored GROUP BY scorer)
JOIN ${stability_over_parts} USING (scorer)
