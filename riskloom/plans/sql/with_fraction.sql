-- Adds `fraction`: 100 * total / row_count, rounded half to even to two places.
SELECT * EXCLUDE (hundredths, rest),
       CAST(hundredths + CAST(2 * rest > row_count OR (2 * rest = row_count AND hundredths % 2 = 1) AS INT) AS DOUBLE)
           / 100 AS fraction
FROM (SELECT *, 10000 * total // row_count AS hundredths, 10000 * total % row_count AS rest FROM $input)
