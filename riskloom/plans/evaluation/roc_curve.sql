SELECT DISTINCT scorer, preds AS threshold,
       (sum(target) OVER flagged)::BIGINT AS tp,
       (sum(1 - target) OVER flagged)::BIGINT AS fp,
       tp / nullif(sum(target) OVER (PARTITION BY scorer), 0) AS tpr,
       fp / nullif(sum(1 - target) OVER (PARTITION BY scorer), 0) AS fpr
FROM ${labelled_scores}
WINDOW flagged AS (PARTITION BY scorer ORDER BY preds DESC)
