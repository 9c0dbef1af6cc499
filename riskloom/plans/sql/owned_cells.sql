-- Every cell of a table as text or as a number, with the row's `owner` column. NaN is null.
SELECT owner, attribute, cell.is_text AS is_text,
       CASE WHEN cell.is_text THEN cell.as_text END AS text,
       CASE WHEN NOT cell.is_text AND isfinite(cell.as_number) THEN cell.as_number END AS number,
       text IS NULL AND number IS NULL AS is_missing
FROM (
    UNPIVOT (
        SELECT owner, {
            'is_text': typeof(COLUMNS(* EXCLUDE owner)) = 'VARCHAR',
            'as_text': CAST(COLUMNS(* EXCLUDE owner) AS VARCHAR),
            'as_number': TRY_CAST(COLUMNS(* EXCLUDE owner) AS DOUBLE)
        }
        FROM $input
    ) ON COLUMNS(* EXCLUDE owner) INTO NAME attribute VALUE cell
)
