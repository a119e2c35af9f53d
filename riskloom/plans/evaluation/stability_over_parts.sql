-- The stability per scorer of the relation "scored", whose parts are weeks.
WITH ginis AS (
    SELECT scorer, 2 * auc - 1 AS gini, count(auc) OVER (PARTITION BY scorer ORDER BY part) - 1 AS x
    FROM ${auc_per_part}
),
lines AS (
    SELECT scorer, count(gini) AS n_weeks, avg(gini) AS mean_gini,
           CASE WHEN n_weeks > 1 THEN regr_slope(gini, x) END AS slope,
           CASE WHEN n_weeks > 1 THEN regr_intercept(gini, x) END AS intercept
    FROM ginis
    GROUP BY scorer
)
SELECT scorer, n_weeks, mean_gini, slope,
       stddev_pop(gini - intercept - slope * x) AS residual_std,
       mean_gini + 88 * least(slope, 0) - 0.5 * residual_std AS stability
FROM lines JOIN ginis USING (scorer)
GROUP BY scorer, n_weeks, mean_gini, slope
