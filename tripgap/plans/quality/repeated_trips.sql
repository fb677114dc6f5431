-- uses: raw_trips
SELECT
    * EXCLUDE (file_month), count(*) AS copies, min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM raw_trips
GROUP BY ALL
HAVING copies > 1
