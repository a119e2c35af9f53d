WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT week_num, count(*) FILTER (target = 0) AS repaid, count(*) FILTER (target = 1) AS defaults,
           row_number() OVER (ORDER BY abs(repaid - defaults) DESC, week_num) AS turn,
           nullif(sum(repaid) OVER (), 0) AS all_repaid,
           nullif(sum(defaults) OVER (), 0) AS all_defaults
    FROM case_base
    WHERE target IN (0, 1)
    GROUP BY week_num
),
placed(turn, fold, held_repaid, held_defaults) AS (
    SELECT 0::BIGINT, NULL::BIGINT, [0, 0, 0, 0, 0]::BIGINT[], [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT turn, choice, new_repaid, new_defaults
    FROM (
        SELECT *, list_avg([list_stddev_pop(new_repaid) / all_repaid,
                            list_stddev_pop(new_defaults) / all_defaults]) AS cost,
               min(cost) OVER () AS least_cost
        FROM (
            SELECT *, held_repaid[choice + 1] + held_defaults[choice + 1] AS size,
                   [n + (i = choice + 1)::INT * repaid FOR n, i IN held_repaid] AS new_repaid,
                   [n + (i = choice + 1)::INT * defaults FOR n, i IN held_defaults] AS new_defaults
            FROM (
                SELECT weeks.*, held_repaid, held_defaults, unnest(range(5)) AS choice
                FROM placed JOIN weeks ON weeks.turn = placed.turn + 1
            )
        )
    )
    WHERE cost <= least_cost + 1e-9
    QUALIFY row_number() OVER (ORDER BY size, choice) = 1
)
SELECT case_id, week_num, fold::INT AS fold
FROM case_base JOIN weeks USING (week_num) JOIN placed USING (turn)
WHERE target IN (0, 1)
