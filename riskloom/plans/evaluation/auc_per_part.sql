-- The Mann-Whitney AUC per scorer and part of the relation "scored", from mid-ranks.
SELECT scorer, part, count(*) AS n_cases, sum(target)::BIGINT AS n_defaults,
       (sum(mid_rank * target) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * (n_cases - n_defaults), 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY scorer, part ORDER BY preds)
              + (count(*) OVER (PARTITION BY scorer, part, preds) - 1) / 2 AS mid_rank
    FROM scored
)
GROUP BY scorer, part
