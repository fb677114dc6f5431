-- uses: footer_entries
SELECT
    own.download_id, own.file_month, 'TYPE_CHANGED' AS finding, col_pos, base.col_name,
    base.col_type AS baseline_type, own.col_type AS file_type
FROM footer_entries own
JOIN footer_entries base USING (col_pos)
WHERE base.is_baseline AND own.col_type IS DISTINCT FROM base.col_type
UNION ALL
SELECT download_id, file_month, 'UNREADABLE', 0, NULL, NULL, NULL FROM trip_files WHERE footer_columns IS NULL
