-- Each of the 13 bins is listed once with half a row, and then each trip is added to its bin.
-- uses: tested_trips
WITH measured AS (
    SELECT
        file_month,
        unnest(['fare_amount', 'tip_amount', 'trip_distance', 'duration_s', 'passenger_count']) AS measure,
        unnest([fare_amount, tip_amount, trip_distance, duration_s, passenger_count]) AS amount,
        unnest([80, 20, 20, 3600, 10]) AS high
    FROM tested_trips
),
weights (file_month, measure, bin, weight) AS (
    SELECT
        file_month, measure,
        CASE WHEN amount IS NULL OR isnan(amount) THEN 12 WHEN amount < 0 THEN 0 WHEN amount >= high THEN 11
            ELSE floor(10 * amount / high) + 1 END,
        1::DOUBLE
    FROM measured
    UNION ALL
    SELECT file_month, measure, unnest(range(13)), 0.5 FROM (SELECT DISTINCT file_month, measure FROM measured)
),
shares AS (
    SELECT
        file_month, measure, bin,
        sum(weight) / sum(sum(weight)) OVER (PARTITION BY file_month, measure) AS share,
        dense_rank() OVER (ORDER BY file_month) AS file_no
    FROM weights
    GROUP BY file_month, measure, bin
)
SELECT
    later.file_month, earlier.file_month AS previous_month, measure,
    sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS stability_index,
    if(stability_index < 0.1, 'STABLE', if(stability_index < 0.25, 'SHIFTED', 'CHANGED')) AS verdict
FROM shares later
JOIN shares earlier USING (measure, bin)
WHERE later.file_no = earlier.file_no + 1
GROUP BY later.file_month, earlier.file_month, measure
