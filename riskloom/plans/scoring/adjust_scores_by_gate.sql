WITH scores AS ${clean_scores},
gated AS (
    SELECT alpha.case_id, alpha.preds AS old_score, second.preds AS gate,
           coalesce(old_score IS NOT NULL AND gate < 0.97701e0, false) AS adjusted
    FROM scores alpha
    LEFT JOIN scores second ON second.case_id = alpha.case_id AND second.scorer = 'gate'
    WHERE alpha.scorer = 'alpha'
)
SELECT case_id, old_score, gate,
       CASE WHEN adjusted THEN greatest(old_score - 0.07201e0, 1e-4) ELSE old_score END AS score,
       adjusted
FROM gated
