WITH filled AS (
    SELECT case_id, week_num, target, column_name,
           coalesce(num_value, avg(num_value) OVER (PARTITION BY column_name)) AS x
    FROM ${static_cells}
)
SELECT * FROM filled PIVOT (max(x) FOR column_name IN (
    'days30_165l', 'days90_310l', 'days120_123l', 'days180_256l', 'days360_512l',
    'numberofqueries_373l', 'pmtscount_423l', 'pmtssum_45a', 'contractssum_5085716l'
))
