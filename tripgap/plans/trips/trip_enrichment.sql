-- uses: enriched_trips
SELECT * EXCLUDE (file_month, duration_s) FROM enriched_trips
