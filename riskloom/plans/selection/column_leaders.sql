-- Each column of the relation "numbers" with its leader: the first earlier leader with which it
-- correlates by at least 0.8, or else itself.
WITH RECURSIVE strong AS (
    SELECT column_b AS column_name, list(column_a) AS partners
    FROM ${correlated_pairs}
    WHERE correlation >= 0.8e0
    GROUP BY column_b
),
queue AS MATERIALIZED (
    SELECT column_name, row_number() OVER (ORDER BY place) AS turn, coalesce(partners, []) AS partners
    FROM (SELECT DISTINCT column_name, place FROM numbers) LEFT JOIN strong USING (column_name)
),
walk(turn, column_name, leader, leaders) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, []::VARCHAR[]
    UNION ALL
    SELECT turn, column_name, coalesce(found, column_name),
           CASE WHEN found IS NULL THEN list_append(leaders, column_name) ELSE leaders END
    FROM (
        SELECT queue.turn, queue.column_name, leaders,
               [name FOR name IN leaders IF list_contains(partners, name)][1] AS found
        FROM walk JOIN queue ON queue.turn = walk.turn + 1
    )
)
SELECT column_name, leader, (list_position(leaders, leader) - 1)::INT AS group_no, turn
FROM walk
WHERE turn > 0
