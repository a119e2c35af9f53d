SELECT scorer, count(*) AS n_cases,
       avg(CASE WHEN target = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS cross_entropy,
       avg((preds - target) ** 2) AS brier
FROM (SELECT *, least(greatest(preds, 1e-7), 1 - 1e-7) AS p FROM ${labelled_scores})
GROUP BY scorer
