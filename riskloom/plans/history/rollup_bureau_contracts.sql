WITH typed AS (
    SELECT * REPLACE (
        if(isfinite(credlmt_230a), credlmt_230a::DOUBLE, NULL) AS credlmt_230a,
        if(isfinite(totalamount_6a), totalamount_6a::DOUBLE, NULL) AS totalamount_6a,
        if(isfinite(debtoutstand_525a), debtoutstand_525a::DOUBLE, NULL) AS debtoutstand_525a,
        if(isfinite(debtoverdue_47a), debtoverdue_47a::DOUBLE, NULL) AS debtoverdue_47a,
        if(isfinite(monthlyinstlamount_332a), monthlyinstlamount_332a::DOUBLE, NULL)
            AS monthlyinstlamount_332a,
        if(isfinite(dpdmax_139p), dpdmax_139p::DOUBLE, NULL) AS dpdmax_139p,
        if(isfinite(nominalrate_281l), nominalrate_281l::DOUBLE, NULL) AS nominalrate_281l,
        if(isfinite(dpdmaxdateyear_596t), dpdmaxdateyear_596t::DOUBLE, NULL)
            AS dpdmaxdateyear_596t,
        try_cast(regexp_extract(dateofcredstart_181d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS dateofcredstart_181d,
        try_cast(regexp_extract(dateofcredend_289d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS dateofcredend_289d,
        try_cast(regexp_extract(lastupdate_1112d, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS lastupdate_1112d
    )
    FROM credit_bureau_a_1
)
SELECT case_id,
       max(num_group1) AS max_num_group1,
       last(num_group1 ORDER BY num_group1) AS last_num_group1,
       max(credlmt_230a) AS max_credlmt_230a,
       last(credlmt_230a ORDER BY num_group1) AS last_credlmt_230a,
       avg(credlmt_230a) AS mean_credlmt_230a,
       max(totalamount_6a) AS max_totalamount_6a,
       last(totalamount_6a ORDER BY num_group1) AS last_totalamount_6a,
       avg(totalamount_6a) AS mean_totalamount_6a,
       max(debtoutstand_525a) AS max_debtoutstand_525a,
       last(debtoutstand_525a ORDER BY num_group1) AS last_debtoutstand_525a,
       avg(debtoutstand_525a) AS mean_debtoutstand_525a,
       max(debtoverdue_47a) AS max_debtoverdue_47a,
       last(debtoverdue_47a ORDER BY num_group1) AS last_debtoverdue_47a,
       avg(debtoverdue_47a) AS mean_debtoverdue_47a,
       max(monthlyinstlamount_332a) AS max_monthlyinstlamount_332a,
       last(monthlyinstlamount_332a ORDER BY num_group1) AS last_monthlyinstlamount_332a,
       avg(monthlyinstlamount_332a) AS mean_monthlyinstlamount_332a,
       max(dpdmax_139p) AS max_dpdmax_139p,
       last(dpdmax_139p ORDER BY num_group1) AS last_dpdmax_139p,
       avg(dpdmax_139p) AS mean_dpdmax_139p,
       max(nominalrate_281l) AS max_nominalrate_281l,
       last(nominalrate_281l ORDER BY num_group1) AS last_nominalrate_281l,
       max(dpdmaxdateyear_596t) AS max_dpdmaxdateyear_596t,
       last(dpdmaxdateyear_596t ORDER BY num_group1) AS last_dpdmaxdateyear_596t,
       max(numberofinstls_320l) AS max_numberofinstls_320l,
       last(numberofinstls_320l ORDER BY num_group1) AS last_numberofinstls_320l,
       max(numberofoverdueinstlmax_1039l) AS max_numberofoverdueinstlmax_1039l,
       last(numberofoverdueinstlmax_1039l ORDER BY num_group1)
           AS last_numberofoverdueinstlmax_1039l,
       max(dateofcredstart_181d) AS max_dateofcredstart_181d,
       last(dateofcredstart_181d ORDER BY num_group1) AS last_dateofcredstart_181d,
       DATE '1970-01-01' + floor(avg(dateofcredstart_181d - DATE '1970-01-01'))::INT
           AS mean_dateofcredstart_181d,
       max(dateofcredend_289d) AS max_dateofcredend_289d,
       last(dateofcredend_289d ORDER BY num_group1) AS last_dateofcredend_289d,
       DATE '1970-01-01' + floor(avg(dateofcredend_289d - DATE '1970-01-01'))::INT
           AS mean_dateofcredend_289d,
       max(lastupdate_1112d) AS max_lastupdate_1112d,
       last(lastupdate_1112d ORDER BY num_group1) AS last_lastupdate_1112d,
       DATE '1970-01-01' + floor(avg(lastupdate_1112d - DATE '1970-01-01'))::INT
           AS mean_lastupdate_1112d,
       max(contractst_545m) AS max_contractst_545m,
       last(contractst_545m ORDER BY num_group1) AS last_contractst_545m,
       max(financialinstitution_591m) AS max_financialinstitution_591m,
       last(financialinstitution_591m ORDER BY num_group1) AS last_financialinstitution_591m,
       max(purposeofcred_426m) AS max_purposeofcred_426m,
       last(purposeofcred_426m ORDER BY num_group1) AS last_purposeofcred_426m,
       max(description_351m) AS max_description_351m,
       last(description_351m ORDER BY num_group1) AS last_description_351m
FROM typed
GROUP BY case_id
