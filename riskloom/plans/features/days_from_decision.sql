WITH offsets AS (
    SELECT case_id, month_decision, weekday_decision, column_name,
           (num_value - decision_day)::BIGINT AS days
    FROM ${static_cells} JOIN ${decision_days} USING (case_id)
    WHERE kind = 'date'
)
SELECT * FROM offsets PIVOT (max(days) FOR column_name IN (
    'lastapplicationdate_877d', 'lastapprdate_640d', 'lastrejectdate_50d',
    'dateofbirth_337d', 'birthdate_574d', 'responsedate_4527233d'
))
