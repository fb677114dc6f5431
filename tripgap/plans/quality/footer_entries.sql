-- One row per column of each readable download. The earliest readable download is the baseline.
SELECT
    download_id, file_month,
    download_id = first(download_id) OVER (ORDER BY file_month, fetched_at, download_id) AS is_baseline,
    generate_subscripts(footer_columns, 1)::INT AS col_pos,
    unnest(footer_columns, recursive := true)
FROM trip_files
WHERE footer_columns IS NOT NULL
