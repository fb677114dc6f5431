-- uses: footer_entries
WITH named AS (
    SELECT DISTINCT ON (download_id, col_name) * FROM footer_entries WHERE col_name IS NOT NULL ORDER BY col_pos DESC
),
expected AS (
    SELECT f.download_id, f.file_month, col_name, col_type, col_pos
    FROM trip_files f JOIN named ON is_baseline AND footer_columns IS NOT NULL
)
SELECT
    download_id, file_month, col_name,
    CASE WHEN expected.col_pos IS NULL THEN 'ADDED' WHEN named.col_pos IS NULL THEN 'MISSING' ELSE 'TYPE_CHANGED' END
        AS drift,
    expected.col_type AS baseline_type,
    named.col_type AS file_type
FROM expected
FULL JOIN named USING (download_id, file_month, col_name)
WHERE drift != 'TYPE_CHANGED' OR baseline_type IS DISTINCT FROM file_type
