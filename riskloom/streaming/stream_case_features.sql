SELECT case_id, week_num, month_decision, weekday_decision, dateofbirth_337d AS birth_days,
       credit_term, ratio_queries_30
FROM case_base JOIN ${days_from_decision} USING (case_id) JOIN ${ratio_features} USING (case_id)
