WITH scored AS ${labelled_scores},
ranges AS (SELECT scorer, min(preds) AS lo, max(preds) AS hi FROM scored GROUP BY scorer),
counts AS (
    SELECT scorer,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (preds - lo) / (hi - lo)), 29) END AS bin_no,
           count(*) AS n
    FROM scored JOIN ranges USING (scorer)
    GROUP BY ALL
)
SELECT scorer, bins.bin_no::INT AS bin_no,
       lo + bins.bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bins.bin_no + 1) * (hi - lo) / 30 AS bin_high,
       coalesce(n, 0) AS n_cases
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) bins
LEFT JOIN counts USING (scorer, bin_no)
