WITH decisions AS ${decision_days},
features AS (
    SELECT case_id, column_name AS feature,
           num_value - CASE WHEN kind = 'date' THEN decision_day ELSE 0 END AS num_value, text_value
    FROM ${static_cells} JOIN decisions USING (case_id)
    UNION ALL SELECT case_id, 'month_decision', month_decision, NULL FROM decisions
    UNION ALL SELECT case_id, 'weekday_decision', weekday_decision, NULL FROM decisions
)
SELECT features.*
FROM features JOIN ${top_listed_names} USING (feature)
WHERE num_value IS NOT NULL OR text_value IS NOT NULL
