-- The relation "unscaled" with z: its values zero-filled, standardised per column and clipped.
SELECT *, CASE WHEN min(x) OVER whole = max(x) OVER whole THEN 0
               ELSE least(greatest((x - avg(x) OVER whole) / stddev_pop(x) OVER whole, -5), 5) END AS z
FROM (SELECT *, coalesce(num_value, 0) AS x FROM unscaled)
WINDOW whole AS (PARTITION BY column_name)
