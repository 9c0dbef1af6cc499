-- Every cell of a table, ids included.
WITH unowned AS (SELECT 0 AS owner, * FROM $input)
SELECT * EXCLUDE owner FROM {{owned_cells unowned}}
