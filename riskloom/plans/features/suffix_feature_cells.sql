-- One row per base case and kept suffix feature, nulls included, with the feature's place in the table.
WITH decisions AS ${decision_days},
tables(table_name, table_no) AS (
    VALUES ('static_cb_0', 0), ('static_0', 1), ('applprev_1', 2), ('tax_registry_a_1', 3),
           ('tax_registry_b_1', 4), ('tax_registry_c_1', 5), ('credit_bureau_a_1', 6),
           ('credit_bureau_b_1', 7), ('person_1', 9), ('credit_bureau_b_2', 12), ('credit_bureau_a_2', 13)
),
gathered AS (
    SELECT case_id,
           func || '_' || column_name
               || CASE WHEN table_no > min(table_no) OVER (PARTITION BY column_name)
                       THEN '_' || table_no ELSE '' END AS feature,
           [table_no,
            CASE WHEN column_name[-1] IN ('a', 'p') THEN 0 WHEN column_name[-1] = 'd' THEN 1
                 WHEN column_name[-1] = 'm' THEN 2 WHEN column_name[-1] IN ('l', 't') THEN 3 ELSE 4 END,
            list_position(['max', 'last', 'mean'], func), column_no] AS place,
           result_kind AS kind, num_value, text_value
    FROM ${history_aggregates} JOIN tables USING (table_name)
    WHERE column_name != 'case_id'
      AND (func IN ('max', 'last') OR func = 'mean' AND column_name[-1] IN ('a', 'p', 'd'))
    UNION ALL
    SELECT case_id, column_name, [table_no, place], kind, num_value, text_value
    FROM ${static_cells} JOIN tables USING (table_name)
    UNION ALL
    SELECT case_id, 'month_decision', [-2], 'number', month_decision, NULL FROM decisions
    UNION ALL
    SELECT case_id, 'weekday_decision', [-1], 'number', weekday_decision, NULL FROM decisions
),
candidates AS (
    SELECT case_id, feature, place, kind = 'category' AS is_text,
           num_value - CASE WHEN kind = 'date' THEN decision_day ELSE 0 END AS num_value, text_value
    FROM gathered JOIN decisions USING (case_id)
),
train AS (SELECT case_id FROM case_base WHERE target IN (0, 1)),
kept AS (
    SELECT feature, place, is_text
    FROM (
        SELECT feature, place, is_text, (SELECT count(*) FROM train) AS n,
               count(num_value) + count(text_value) AS n_filled, count(DISTINCT text_value) AS n_texts
        FROM candidates JOIN train USING (case_id)
        GROUP BY feature, place, is_text
    )
    WHERE (n - n_filled) / n <= 0.7e0
      AND (NOT is_text OR n_texts + (n_filled < n)::INT BETWEEN 2 AND 200)
)
SELECT slots.*, num_value, text_value
FROM (SELECT case_id, target, unnest((SELECT list(kept) FROM kept), recursive := true) FROM case_base) slots
LEFT JOIN candidates USING (case_id, feature)
