SELECT scorer, avg(target) AS default_rate, avg(hit_rate) FILTER (target = 1) AS average_precision
FROM (
    SELECT *, avg(target) OVER (PARTITION BY scorer ORDER BY preds DESC) AS hit_rate
    FROM ${labelled_scores}
)
GROUP BY scorer
