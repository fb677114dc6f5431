-- uses: tested_trips
SELECT * EXCLUDE (file_month, duration_s, failed, h3_pickup_res8, h3_dropoff_res8, is_clean, is_enriched)
FROM tested_trips
WHERE is_clean
