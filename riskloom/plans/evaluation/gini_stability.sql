WITH scored AS (SELECT *, week_num AS part FROM ${labelled_scores})
SELECT * FROM ${stability_over_parts}
