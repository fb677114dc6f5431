-- uses: enriched_trips
SELECT 'day_of_week' AS dimension, day_of_week AS slot, count(*) AS trip_count FROM enriched_trips GROUP BY slot
UNION ALL
SELECT 'hour_of_day', hour_of_day, count(*) FROM enriched_trips GROUP BY hour_of_day
