WITH leaves AS (
    SELECT list_position(['alpha', 'beta', 'gamma'], scorer)::INT AS node_id, case_id, preds
    FROM ${clean_scores}
    WHERE scorer IN ('alpha', 'beta', 'gamma')
),
below_root AS (
    SELECT * FROM leaves
    UNION ALL
    SELECT 4, case_id, avg(preds) FROM leaves
    WHERE node_id IN (1, 2) GROUP BY case_id HAVING count(*) = 2
)
SELECT * FROM below_root
UNION ALL
SELECT 0, case_id, avg(preds) FROM below_root
WHERE node_id IN (4, 3) GROUP BY case_id HAVING count(*) = 2
