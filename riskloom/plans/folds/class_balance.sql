WITH classes AS (SELECT target, count(*) AS n_cases FROM case_base WHERE target IN (0, 1) GROUP BY target)
SELECT target, n_cases, n_cases / sum(n_cases) OVER () AS share,
       sum(n_cases) OVER () / (2 * n_cases) AS class_weight,
       ln(sum(n_cases) FILTER (target = 1) OVER () / sum(n_cases) FILTER (target = 0) OVER ())
           AS prior_log_odds
FROM classes
