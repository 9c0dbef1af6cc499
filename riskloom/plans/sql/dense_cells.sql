-- The cells of the columns that are less than 59.995% missing.
SELECT * FROM {{owned_cells $input}}
QUALIFY 100000 * count_if(is_missing) OVER (PARTITION BY attribute) < 59995 * count(*) OVER (PARTITION BY attribute)
