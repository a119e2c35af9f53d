-- One row per base case and kept spec feature, nulls included.
WITH RECURSIVE decisions AS ${decision_days},
statics AS ${static_cells},
defined AS (
    SELECT case_id, feature, result_kind AS kind, num_value, text_value
    FROM ${history_aggregates} found
    JOIN feature_spec spec
      ON spec.source_table = table_name AND spec.source_column = column_name AND spec.func = found.func
),
plain AS (
    SELECT case_id, feature, kind = 'category' AS is_text,
           num_value - CASE WHEN kind = 'date' THEN decision_day ELSE 0 END AS num_value, text_value
    FROM (SELECT * FROM defined
          UNION ALL SELECT case_id, column_name, kind, num_value, text_value FROM statics
          UNION ALL SELECT case_id, 'month_decision', 'number', month_decision, NULL FROM decisions
          UNION ALL SELECT case_id, 'weekday_decision', 'number', weekday_decision, NULL FROM decisions)
    JOIN decisions USING (case_id)
),
ratios AS (
    SELECT *, row_number() OVER (ORDER BY entry_no, feature) AS turn
    FROM feature_spec
    WHERE func = 'ratio'
),
divided(case_id, turn, names, results) AS (
    SELECT case_id, 0::BIGINT, list(feature ORDER BY feature), list(num_value ORDER BY feature)
    FROM plain
    WHERE feature IN (SELECT unnest([source_column, divisor]) FROM ratios)
    GROUP BY case_id
    UNION ALL
    SELECT case_id, ratios.turn, list_append(names, feature),
           list_append(results, results[list_position(names, source_column)]
                                / nullif(results[list_position(names, divisor)], 0))
    FROM divided JOIN ratios ON ratios.turn = divided.turn + 1
),
candidates AS (
    SELECT * FROM plain
    UNION ALL
    SELECT case_id, names[-1], false, results[-1], NULL
    FROM divided
    WHERE turn > 0 AND isfinite(results[-1])
),
tallies AS (
    SELECT feature, is_text, (SELECT count(*) FROM case_base) AS n,
           count(num_value) + count(text_value) AS n_filled, count(DISTINCT text_value) AS n_texts
    FROM candidates
    GROUP BY feature, is_text
    UNION ALL
    SELECT column_name, kind = 'category', count(*), count_if(is_filled), count(DISTINCT text_value)
    FROM statics
    WHERE is_labelled AND has_row
    GROUP BY column_name, kind
),
kept AS (
    SELECT feature, is_text
    FROM tallies
    GROUP BY feature, is_text
    HAVING bool_and((n - n_filled) / n <= 0.95e0
                    AND (NOT is_text OR n_texts + (n_filled < n)::INT BETWEEN 2 AND 200))
)
SELECT case_id, feature, is_text, num_value, text_value
FROM (SELECT case_id, unnest((SELECT list(kept) FROM kept), recursive := true) FROM case_base)
LEFT JOIN candidates USING (case_id, feature, is_text)
