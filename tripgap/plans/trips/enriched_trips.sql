-- The trips that reach the analysis, with the hour of the week of their pickup.
-- uses: tested_trips
SELECT
    * EXCLUDE (failed, is_clean, is_enriched),
    (isodow(tpep_pickup_datetime) - 1)::INT AS day_of_week,
    hour(tpep_pickup_datetime)::INT AS hour_of_day
FROM tested_trips
WHERE is_enriched
