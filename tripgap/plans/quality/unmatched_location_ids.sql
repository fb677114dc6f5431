-- uses: clean_trips
SELECT trip_end, location_id, count(*) AS trip_count
FROM (SELECT pulocationid AS pickup, dolocationid AS dropoff FROM clean_trips)
UNPIVOT (location_id FOR trip_end IN (pickup, dropoff))
WHERE location_id NOT IN (SELECT location_id FROM zone_lookup)
GROUP BY ALL
