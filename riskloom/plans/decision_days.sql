-- Each base case's decision, as days since 1970 and as calendar features.
SELECT case_id, num_value AS decision_day,
       month(DATE '1970-01-01' + num_value::INT)::INT AS month_decision,
       isodow(DATE '1970-01-01' + num_value::INT)::INT AS weekday_decision
FROM ${raw_cells}
WHERE table_name = 'case_base' AND column_name = 'date_decision'
