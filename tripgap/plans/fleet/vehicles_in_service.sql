-- One running count over all time, also read at each full hour that a trip runs through.
-- uses: clean_trips
WITH spans AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS start, date_trunc('second', tpep_dropoff_datetime) AS stop
    FROM clean_trips
    WHERE start < stop
),
touched AS (SELECT *, unnest(range(date_trunc('hour', start), stop, INTERVAL 1 HOUR)) AS hour_start FROM spans),
events (moment, step) AS (
    SELECT start, 1 FROM spans UNION ALL SELECT stop, -1 FROM spans UNION ALL SELECT hour_start, 0 FROM touched
),
levels AS (SELECT date_trunc('hour', moment) AS hour_start, sum(step) OVER (ORDER BY moment) AS occupied FROM events)
SELECT
    hour_start,
    count(*) AS trips_under_way,
    peak_vehicles,
    sum(epoch(least(stop, hour_start + INTERVAL 1 HOUR) - greatest(start, hour_start))) / 3600 AS mean_vehicles
FROM touched
JOIN (SELECT hour_start, max(occupied)::BIGINT AS peak_vehicles FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY hour_start, peak_vehicles
