SELECT scorer, threshold,
       count(*) FILTER (target = 0 AND preds <= threshold) AS tn,
       count(*) FILTER (target = 0 AND preds > threshold) AS fp,
       count(*) FILTER (target = 1 AND preds <= threshold) AS fn,
       count(*) FILTER (target = 1 AND preds > threshold) AS tp,
       (tp + tn) / count(*) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision_value,
       tp / nullif(tp + fn, 0) AS recall
FROM (SELECT *, unnest([0.5, 0.1, 0.01]::DOUBLE[]) AS threshold FROM ${labelled_scores})
GROUP BY scorer, threshold
