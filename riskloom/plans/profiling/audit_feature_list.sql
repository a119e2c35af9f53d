WITH available AS (
    SELECT feature FROM feature_spec
    UNION SELECT unnest(['month_decision', 'weekday_decision'])
    UNION SELECT column_name FROM information_schema.columns
          WHERE table_name IN ('static_0', 'static_cb_0') AND column_name != 'case_id'
)
SELECT feature, coalesce(n, 0) AS n_listed, available.feature IS NOT NULL AS is_available,
       CASE WHEN NOT is_available THEN 'missing'
            WHEN n_listed = 0 THEN 'unlisted'
            WHEN n_listed = 1 THEN 'ok'
            ELSE 'repeated' END AS status
FROM available FULL JOIN (SELECT feature, count(*) AS n FROM feature_list GROUP BY ALL) USING (feature)
