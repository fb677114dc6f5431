-- uses: trip_ends
WITH moments AS (SELECT h3_cell, date_trunc('second', own_time) AS moment, demand FROM trip_ends)
SELECT
    freed.h3_cell, hour(freed.moment)::INT AS dropoff_hour, count(*) AS dropoffs,
    count(hired.moment) AS followed_dropoffs,
    quantile_disc(date_diff('second', freed.moment, hired.moment), 0.5) AS median_wait_s
FROM (FROM moments WHERE demand = 0) freed
ASOF LEFT JOIN (FROM moments WHERE demand = 1) hired ON hired.h3_cell = freed.h3_cell AND freed.moment <= hired.moment
GROUP BY ALL
