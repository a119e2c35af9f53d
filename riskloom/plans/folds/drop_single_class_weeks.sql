SELECT case_id, week_num, target
FROM case_base
WHERE target IN (0, 1)
QUALIFY avg(target) OVER (PARTITION BY week_num) NOT IN (0, 1)
