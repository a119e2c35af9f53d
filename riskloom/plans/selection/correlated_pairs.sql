-- The correlation of every two columns of the relation "numbers" that share a bucket.
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(a.num_value + b.num_value) AS n_pairs,
       CASE WHEN min(a.num_value + 0 * b.num_value) < max(a.num_value + 0 * b.num_value)
             AND min(b.num_value + 0 * a.num_value) < max(b.num_value + 0 * a.num_value)
            THEN corr(a.num_value, b.num_value) END AS correlation
FROM numbers a JOIN numbers b ON a.case_id = b.case_id AND a.bucket = b.bucket AND a.place < b.place
GROUP BY a.column_name, b.column_name
