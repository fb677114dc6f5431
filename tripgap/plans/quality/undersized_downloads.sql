SELECT * EXCLUDE (footer_columns) FROM trip_files WHERE coalesce(size_bytes, 0) < 10000000
