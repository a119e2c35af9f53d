-- One row per value of every raw table. A usable value is in num_value (dates as days since 1970,
-- flags as 0 or 1) or in text_value; raw_value is the value as stored.
WITH unpivoted AS ${core_values},
described AS (
    SELECT DISTINCT table_name, column_name, ordinal_position AS column_no,
           replace(lower(data_type), 'varchar', 'string') AS stored_type,
           CASE WHEN stored_type = 'boolean' THEN 'flag'
                WHEN stored_type != 'string' THEN 'number'
                WHEN column_name LIKE '%d' OR column_name = 'date_decision' THEN 'date'
                ELSE 'category' END AS kind
    FROM information_schema.columns
)
SELECT table_name, row_key[1] AS case_id, row_key, column_name, column_no, stored_type, kind,
       column_name IN ('case_id', 'num_group1', 'num_group2') AS is_key,
       raw_value,
       CASE WHEN kind = 'flag' THEN (raw_value = 'true')::DOUBLE
            WHEN kind = 'number' AND isfinite(try_cast(raw_value AS DOUBLE))
            THEN try_cast(raw_value AS DOUBLE)
            WHEN kind = 'date' AND length(raw_value) = 10
             AND try_cast(raw_value AS DATE)::VARCHAR = raw_value
            THEN try_cast(raw_value AS DATE) - DATE '1970-01-01' END AS num_value,
       CASE WHEN kind = 'category' THEN raw_value END AS text_value,
       num_value IS NOT NULL OR text_value IS NOT NULL AS is_filled
FROM unpivoted JOIN described USING (table_name, column_name)
