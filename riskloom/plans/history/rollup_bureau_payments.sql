WITH typed AS (
    SELECT * REPLACE (
        if(isfinite(pmts_dpd_1073p), pmts_dpd_1073p::DOUBLE, NULL) AS pmts_dpd_1073p,
        if(isfinite(pmts_dpd_303p), pmts_dpd_303p::DOUBLE, NULL) AS pmts_dpd_303p,
        if(isfinite(pmts_overdue_1140a), pmts_overdue_1140a::DOUBLE, NULL) AS pmts_overdue_1140a,
        if(isfinite(pmts_overdue_1152a), pmts_overdue_1152a::DOUBLE, NULL) AS pmts_overdue_1152a,
        if(isfinite(pmts_month_158t), pmts_month_158t::DOUBLE, NULL) AS pmts_month_158t,
        if(isfinite(pmts_year_1139t), pmts_year_1139t::DOUBLE, NULL) AS pmts_year_1139t,
        if(isfinite(collater_valueofguarantee_1124l), collater_valueofguarantee_1124l::DOUBLE, NULL)
            AS collater_valueofguarantee_1124l
    )
    FROM credit_bureau_a_2
)
SELECT case_id,
       count(num_group2) AS count_num_group2,
       count(subjectroles_name_541m) AS count_subjectroles_name_541m,
       min(pmts_dpd_1073p) AS min_pmts_dpd_1073p,
       avg(pmts_dpd_1073p) AS mean_pmts_dpd_1073p,
       max(pmts_dpd_1073p) AS max_pmts_dpd_1073p,
       min(pmts_dpd_303p) AS min_pmts_dpd_303p,
       avg(pmts_dpd_303p) AS mean_pmts_dpd_303p,
       max(pmts_dpd_303p) AS max_pmts_dpd_303p,
       min(pmts_overdue_1140a) AS min_pmts_overdue_1140a,
       avg(pmts_overdue_1140a) AS mean_pmts_overdue_1140a,
       max(pmts_overdue_1140a) AS max_pmts_overdue_1140a,
       min(pmts_overdue_1152a) AS min_pmts_overdue_1152a,
       avg(pmts_overdue_1152a) AS mean_pmts_overdue_1152a,
       max(pmts_overdue_1152a) AS max_pmts_overdue_1152a,
       min(pmts_month_158t) AS min_pmts_month_158t,
       avg(pmts_month_158t) AS mean_pmts_month_158t,
       max(pmts_month_158t) AS max_pmts_month_158t,
       last(pmts_month_158t ORDER BY num_group1, num_group2) AS last_pmts_month_158t,
       min(pmts_year_1139t) AS min_pmts_year_1139t,
       avg(pmts_year_1139t) AS mean_pmts_year_1139t,
       max(pmts_year_1139t) AS max_pmts_year_1139t,
       last(pmts_year_1139t ORDER BY num_group1, num_group2) AS last_pmts_year_1139t,
       max(collater_valueofguarantee_1124l) AS max_collater_valueofguarantee_1124l,
       min(collater_typofvalofguarant_298m) AS min_collater_typofvalofguarant_298m,
       max(collater_typofvalofguarant_298m) AS max_collater_typofvalofguarant_298m,
       last(collater_typofvalofguarant_298m ORDER BY num_group1, num_group2)
           AS last_collater_typofvalofguarant_298m,
       min(subjectroles_name_541m) AS min_subjectroles_name_541m,
       max(subjectroles_name_541m) AS max_subjectroles_name_541m,
       last(subjectroles_name_541m ORDER BY num_group1, num_group2) AS last_subjectroles_name_541m
FROM typed
GROUP BY case_id
