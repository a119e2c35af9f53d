WITH covered AS (SELECT scorer, list(DISTINCT case_id) AS ids FROM scorecard_scores GROUP BY scorer)
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b,
       len(a.ids) + len(b.ids) - list_unique(a.ids || b.ids)::BIGINT AS n_both,
       len(a.ids) - n_both AS n_only_a,
       len(b.ids) - n_both AS n_only_b,
       n_only_a = 0 AND n_only_b = 0 AS same_keys
FROM covered a JOIN covered b ON a.scorer < b.scorer
