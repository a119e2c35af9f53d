WITH encoded AS (
    SELECT case_id, column_name, num_value FROM ${encoded_spec_cells}
    UNION ALL
    SELECT case_id, 'week_num', week_num FROM case_base
),
filled AS (
    SELECT column_name, (case_id % 5 + 5) % 5 AS chunk, target,
           coalesce(num_value, least(greatest(avg(num_value) OVER whole, min(num_value) OVER whole),
                                     max(num_value) OVER whole)) AS x
    FROM encoded JOIN case_base USING (case_id)
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name AS feature,
       max(f_score) FILTER (chunk = 0) AS score_0,
       max(f_score) FILTER (chunk = 1) AS score_1,
       max(f_score) FILTER (chunk = 2) AS score_2,
       max(f_score) FILTER (chunk = 3) AS score_3,
       max(f_score) FILTER (chunk = 4) AS score_4,
       score_0 + score_1 + score_2 + score_3 + score_4 AS total_score
FROM ${f_per_chunk}
GROUP BY column_name
