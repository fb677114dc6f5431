-- Two rows per enriched trip: demand where it began and supply where it ended.
-- uses: enriched_trips
SELECT *, h3_pickup_res8 AS h3_cell, pulocationid AS location_id, tpep_pickup_datetime AS own_time,
    1 AS demand, 0 AS supply
FROM enriched_trips
UNION ALL
SELECT *, h3_dropoff_res8, dolocationid, tpep_dropoff_datetime, 0, 1
FROM enriched_trips
