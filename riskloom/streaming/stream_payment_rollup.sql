WITH payments AS (
    SELECT case_id, num_group1, num_group2,
           if(isfinite(pmts_dpd_1073p), pmts_dpd_1073p, NULL) AS days_late,
           if(isfinite(pmts_overdue_1140a), pmts_overdue_1140a, NULL) AS overdue
    FROM credit_bureau_a_2
)
SELECT case_id, count(*) AS n_rows,
       max(days_late) AS max_pmts_dpd_1073p,
       avg(days_late) AS mean_pmts_dpd_1073p,
       coalesce(sum(overdue), 0) AS sum_pmts_overdue_1140a,
       last(overdue ORDER BY num_group1, num_group2) AS last_pmts_overdue_1140a
FROM payments
GROUP BY case_id
