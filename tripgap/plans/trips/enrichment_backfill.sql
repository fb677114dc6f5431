-- uses: enriched_trips
SELECT
    file_month, tpep_pickup_datetime::DATE AS pickup_date, h3_pickup_res8 AS h3_cell, count(*) AS trip_count,
    sum(passenger_count) AS passengers, sum(fare_amount) AS fare_usd,
    count(*) FILTER (airport_fee > 0 AND NOT isnan(airport_fee)) AS airport_fee_trips
FROM enriched_trips
WHERE file_month IN (SELECT file_month FROM trip_files WHERE size_bytes >= 10000000)
GROUP BY ALL
