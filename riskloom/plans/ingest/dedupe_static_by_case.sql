SELECT *, count(*) AS n_copies FROM static_0 GROUP BY ALL
