-- uses: tested_trips
SELECT
    file_month, pickup_month,
    CASE
        WHEN pickup_month = 'unknown' THEN 'UNKNOWN'
        WHEN pickup_month < file_month THEN 'LATE'
        WHEN pickup_month > file_month THEN 'FUTURE'
        ELSE 'ON_TIME'
    END AS timing,
    count(*) AS raw_rows,
    count(*) FILTER (is_enriched) AS enriched_rows
FROM (SELECT *, coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month FROM tested_trips)
GROUP BY file_month, pickup_month
