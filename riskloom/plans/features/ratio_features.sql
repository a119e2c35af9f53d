WITH operands AS (
    SELECT * FROM (SELECT case_id, column_name, num_value FROM ${raw_cells})
    PIVOT (max(num_value) FOR column_name IN (
        'days30_165l', 'days90_310l', 'days120_123l', 'days180_256l', 'days360_512l',
        'credamount_770a' AS credit, 'annuity_780a' AS annuity, 'mainoccupationinc_437a' AS income,
        'childnum_21l' AS children, 'empl_employedfrom_271d' AS employed, 'date_decision' AS decided
    ))
),
quotients AS (
    SELECT case_id,
           days30_165l / days360_512l AS ratio_queries_30,
           days90_310l / days360_512l AS ratio_queries_90,
           days120_123l / days360_512l AS ratio_queries_120,
           days180_256l / days360_512l AS ratio_queries_180,
           credit / income AS credit_income_percent,
           annuity / income AS annuity_income_percent,
           credit / annuity AS credit_annuity_percent,
           annuity / credit AS credit_term,
           income / children AS children_cnt_income_percent,
           credit_term / (employed - decided) AS annuity_length_employed_percent
    FROM case_base JOIN operands USING (case_id)
)
SELECT case_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE case_id)) THEN COLUMNS(* EXCLUDE case_id) END
FROM quotients
