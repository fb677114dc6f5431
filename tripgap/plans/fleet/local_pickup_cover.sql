-- uses: trip_ends
WITH days AS (
    SELECT h3_cell, sum(demand) AS d, sum(supply) AS s, greatest(max(deficit), 0) AS brought_in
    FROM (
        SELECT *, sum(demand - supply) OVER so_far AS deficit
        FROM trip_ends
        WINDOW so_far AS (PARTITION BY h3_cell, own_time::DATE ORDER BY date_trunc('minute', own_time))
    )
    GROUP BY h3_cell, own_time::DATE
)
SELECT
    h3_cell,
    sum(d)::BIGINT AS demand_trips,
    sum(s)::BIGINT AS supply_trips,
    sum(brought_in)::BIGINT AS empty_arrivals,
    sum(s + brought_in - d)::BIGINT AS empty_departures,
    sum(d - brought_in) / nullif(sum(d), 0) AS local_share
FROM days
GROUP BY h3_cell
