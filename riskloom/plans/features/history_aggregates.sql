-- Every function of every history column, per case. Dates are days since 1970.
WITH wide AS (
    SELECT table_name, column_name, column_no, kind, case_id,
           [('min', min(num_value), min(text_value)),
            ('max', max(num_value), max(text_value)),
            ('last', last(num_value ORDER BY row_key), last(text_value ORDER BY row_key)),
            ('mean', avg(num_value), NULL),
            ('median', median(num_value), NULL),
            ('sum', CASE WHEN kind IN ('number', 'flag') THEN coalesce(sum(num_value), 0) END, NULL),
            ('count', count(*) FILTER (is_filled), NULL)]
               ::STRUCT(func VARCHAR, result DOUBLE, text_value VARCHAR)[] AS results
    FROM ${raw_cells}
    WHERE table_name[-1] IN ('1', '2')
    GROUP BY table_name, column_name, column_no, kind, case_id
)
SELECT table_name, column_name, column_no, case_id, func,
       CASE WHEN kind = 'date' AND func NOT IN ('sum', 'count') THEN 'date'
            WHEN kind = 'category' AND func IN ('min', 'max', 'last') THEN 'category'
            ELSE 'number' END AS result_kind,
       CASE WHEN result_kind = 'date' THEN floor(result) ELSE result END AS num_value,
       text_value
FROM (SELECT * EXCLUDE results, unnest(results, recursive := true) FROM wide)
