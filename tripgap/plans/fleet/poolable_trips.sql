-- A departure needs enough seats for everybody, and enough vehicles for the parties that cannot ride together.
-- uses: enriched_trips
WITH departures AS (
    SELECT
        h3_pickup_res8 AS h3_cell,
        count(*) AS parties,
        greatest(ceil(sum(seats) / 4), count(*) FILTER (seats > 2) + ceil(count(*) FILTER (seats = 2) / 2)) AS vehicles
    FROM (SELECT *, least(floor(passenger_count), 4) AS seats FROM enriched_trips)
    GROUP BY h3_pickup_res8, h3_dropoff_res8, time_bucket(INTERVAL 10 MINUTE, tpep_pickup_datetime)
)
SELECT
    h3_cell,
    sum(parties)::BIGINT AS demand_trips,
    sum(parties - vehicles)::BIGINT AS vehicles_saved,
    vehicles_saved / demand_trips AS saved_share
FROM departures
GROUP BY h3_cell
