SELECT case_id, week_num, row_number() OVER (ORDER BY week_num, case_id) - 1 AS row_no,
       CASE WHEN row_no < 4 * count(*) OVER () // 5 THEN 'train' ELSE 'valid' END AS slice_name
FROM case_base
WHERE target IN (0, 1)
