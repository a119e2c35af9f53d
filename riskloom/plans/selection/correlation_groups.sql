WITH numbers AS (SELECT *, 0 AS bucket FROM ${static_cells} WHERE kind = 'number')
SELECT column_name, leader, group_no FROM ${column_leaders}
