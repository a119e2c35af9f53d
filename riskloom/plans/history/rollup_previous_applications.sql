WITH typed AS (
    SELECT * REPLACE (
        if(isfinite(maxdpdtolerance_577p), maxdpdtolerance_577p::DOUBLE, NULL)
            AS maxdpdtolerance_577p,
        if(isfinite(annuity_853a), annuity_853a::DOUBLE, NULL) AS annuity_853a,
        if(isfinite(credamount_590a), credamount_590a::DOUBLE, NULL) AS credamount_590a,
        if(isfinite(mainoccupationinc_437a), mainoccupationinc_437a::DOUBLE, NULL)
            AS mainoccupationinc_437a,
        try_cast(regexp_extract(approvaldate_319d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS approvaldate_319d,
        try_cast(regexp_extract(employedfrom_700d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS employedfrom_700d
    )
    FROM applprev_1
)
SELECT case_id,
       count(num_group1) AS count_num_group1,
       min(maxdpdtolerance_577p) AS min_maxdpdtolerance_577p,
       max(maxdpdtolerance_577p) AS max_maxdpdtolerance_577p,
       avg(maxdpdtolerance_577p) AS mean_maxdpdtolerance_577p,
       coalesce(sum(maxdpdtolerance_577p), 0) AS sum_maxdpdtolerance_577p,
       last(maxdpdtolerance_577p ORDER BY num_group1) AS last_maxdpdtolerance_577p,
       min(annuity_853a) AS min_annuity_853a,
       max(annuity_853a) AS max_annuity_853a,
       avg(annuity_853a) AS mean_annuity_853a,
       coalesce(sum(annuity_853a), 0) AS sum_annuity_853a,
       last(annuity_853a ORDER BY num_group1) AS last_annuity_853a,
       min(credamount_590a) AS min_credamount_590a,
       max(credamount_590a) AS max_credamount_590a,
       avg(credamount_590a) AS mean_credamount_590a,
       coalesce(sum(credamount_590a), 0) AS sum_credamount_590a,
       last(credamount_590a ORDER BY num_group1) AS last_credamount_590a,
       min(mainoccupationinc_437a) AS min_mainoccupationinc_437a,
       max(mainoccupationinc_437a) AS max_mainoccupationinc_437a,
       avg(mainoccupationinc_437a) AS mean_mainoccupationinc_437a,
       coalesce(sum(mainoccupationinc_437a), 0) AS sum_mainoccupationinc_437a,
       last(mainoccupationinc_437a ORDER BY num_group1) AS last_mainoccupationinc_437a,
       median(mainoccupationinc_437a) AS median_mainoccupationinc_437a,
       min(approvaldate_319d) AS min_approvaldate_319d,
       max(approvaldate_319d) AS max_approvaldate_319d,
       DATE '1970-01-01' + floor(avg(approvaldate_319d - DATE '1970-01-01'))::INT
           AS mean_approvaldate_319d,
       last(approvaldate_319d ORDER BY num_group1) AS last_approvaldate_319d,
       min(employedfrom_700d) AS min_employedfrom_700d,
       max(employedfrom_700d) AS max_employedfrom_700d,
       DATE '1970-01-01' + floor(avg(employedfrom_700d - DATE '1970-01-01'))::INT
           AS mean_employedfrom_700d,
       last(employedfrom_700d ORDER BY num_group1) AS last_employedfrom_700d,
       max(cancelreason_3545846m) AS max_cancelreason_3545846m,
       last(cancelreason_3545846m ORDER BY num_group1) AS last_cancelreason_3545846m,
       max(credtype_587l) AS max_credtype_587l,
       last(credtype_587l ORDER BY num_group1) AS last_credtype_587l,
       min(isbidproduct_390l) AS min_isbidproduct_390l,
       max(isbidproduct_390l) AS max_isbidproduct_390l,
       last(isbidproduct_390l ORDER BY num_group1) AS last_isbidproduct_390l,
       avg(isbidproduct_390l::INT) AS mean_isbidproduct_390l,
       count(*) FILTER (isbidproduct_390l) AS sum_isbidproduct_390l
FROM typed
GROUP BY case_id
