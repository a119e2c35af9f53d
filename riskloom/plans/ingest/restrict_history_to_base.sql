WITH per_case AS (
    SELECT table_name, case_id, count(*) AS n, case_id IN (SELECT case_id FROM case_base) AS in_base
    FROM ${raw_cells}
    WHERE table_name != 'case_base' AND column_name = 'case_id'
    GROUP BY table_name, case_id
)
SELECT table_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (in_base), 0)::BIGINT AS n_kept_rows,
       count(*) FILTER (in_base) AS n_kept_cases,
       count(*) FILTER (NOT in_base) AS n_orphan_cases,
       (SELECT count(*) FROM case_base) - n_kept_cases AS n_cases_without_rows,
       coalesce(max(n) FILTER (in_base), 0) AS max_rows_per_case
FROM per_case
GROUP BY table_name
