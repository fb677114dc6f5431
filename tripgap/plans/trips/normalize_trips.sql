-- uses: raw_trips
SELECT * EXCLUDE (file_month) FROM raw_trips
