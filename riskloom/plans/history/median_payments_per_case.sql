WITH typed AS (
    SELECT * REPLACE (
        if(isfinite(pmts_dpd_1073p), pmts_dpd_1073p::DOUBLE, NULL) AS pmts_dpd_1073p,
        if(isfinite(pmts_overdue_1140a), pmts_overdue_1140a::DOUBLE, NULL) AS pmts_overdue_1140a,
        if(isfinite(pmts_dpd_303p), pmts_dpd_303p::DOUBLE, NULL) AS pmts_dpd_303p,
        if(isfinite(pmts_overdue_1152a), pmts_overdue_1152a::DOUBLE, NULL) AS pmts_overdue_1152a,
        if(isfinite(pmts_year_1139t), pmts_year_1139t::DOUBLE, NULL) AS pmts_year_1139t
    )
    FROM credit_bureau_a_2
)
SELECT case_id,
       count(*) AS n_rows,
       median(pmts_dpd_1073p) AS median_pmts_dpd_1073p,
       median(pmts_overdue_1140a) AS median_pmts_overdue_1140a,
       median(pmts_dpd_303p) AS median_pmts_dpd_303p,
       median(pmts_overdue_1152a) AS median_pmts_overdue_1152a,
       median(pmts_year_1139t) AS median_pmts_year_1139t
FROM typed
GROUP BY case_id
