-- uses: raw_trips
SELECT
    file_month,
    (SELECT count(*) FROM trip_files f WHERE f.file_month = m.file_month) AS downloads,
    (
        SELECT count(*) FROM trip_files f WHERE f.file_month = m.file_month AND coalesce(size_bytes, 0) < 10000000
    ) AS rejected_downloads,
    (
        SELECT download_id FROM trip_files f WHERE f.file_month = m.file_month AND size_bytes >= 10000000
        ORDER BY fetched_at DESC, download_id DESC LIMIT 1
    ) AS landed_download_id,
    (
        SELECT count(*) FROM raw_trips t
        WHERE t.file_month = m.file_month
            AND t.file_month IN (SELECT file_month FROM trip_files WHERE size_bytes >= 10000000)
    ) AS landed_rows
FROM (SELECT file_month FROM trip_files UNION SELECT file_month FROM raw_trips) m
