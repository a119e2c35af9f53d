SELECT column_name, count(*) FILTER (NOT is_filled) AS n_null, n_null / count(*) AS null_share,
       null_share <= 0.95e0 AS kept_at_95, null_share <= 0.7e0 AS kept_at_70
FROM ${static_cells}
GROUP BY column_name
