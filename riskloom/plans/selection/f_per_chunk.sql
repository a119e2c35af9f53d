-- The one-way ANOVA F of x between the two outcomes, per column and chunk of the relation "filled".
WITH classes AS (
    SELECT column_name, chunk, target, count(*) AS n, avg(x) AS mean, var_pop(x) * n AS within,
           min(x) < max(x) AS varies,
           sum(sum(x)) OVER both_classes / sum(n) OVER both_classes AS grand_mean
    FROM filled
    WHERE target IN (0, 1)
    GROUP BY column_name, chunk, target
    WINDOW both_classes AS (PARTITION BY column_name, chunk)
)
SELECT column_name, chunk,
       max(mean) FILTER (target = 0) AS mean_repaid,
       max(mean) FILTER (target = 1) AS mean_default,
       CASE WHEN count(*) = 2 AND bool_or(varies)
            THEN sum(n * (mean - grand_mean) ** 2) / (sum(within) / (sum(n) - 2)) END AS raw_score,
       CASE WHEN raw_score < 1e-12 THEN 0 ELSE raw_score END AS f_score
FROM classes
GROUP BY column_name, chunk
