WITH records AS (
    SELECT case_id, name_4527232m AS name,
           if(isfinite(amount_4527230a), amount_4527230a, NULL) AS amount,
           try_cast(regexp_extract(recorddate_4527225d, '^\d{4}-\d\d-\d\d$') AS DATE)
               - try_cast(regexp_extract(date_decision, '^\d{4}-\d\d-\d\d$') AS DATE) AS days
    FROM tax_registry_a_1 JOIN case_base USING (case_id)
),
rolled AS (
    SELECT case_id, count(*) AS n_records,
           min(amount) AS min_amount, avg(amount) AS mean_amount, max(amount) AS max_amount,
           coalesce(sum(amount), 0) AS sum_amount,
           min(days) AS min_days, floor(avg(days))::BIGINT AS mean_days, max(days) AS max_days,
           max(name) AS max_name
    FROM records
    GROUP BY case_id
)
SELECT * FROM (SELECT case_id FROM case_base) LEFT JOIN rolled USING (case_id)
