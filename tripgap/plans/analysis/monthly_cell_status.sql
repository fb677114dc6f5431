-- uses: trip_ends gap_cells
WITH months AS (
    SELECT
        h3_cell, date_trunc('month', tpep_pickup_datetime) AS first_day,
        sum(demand)::BIGINT AS d, sum(supply)::BIGINT AS s,
        (20000 * s + d) // nullif(2 * d, 0) AS ratio,
        CASE WHEN ratio < 9000 THEN 'UNDERSUPPLIED' WHEN ratio <= 11000 THEN 'BALANCED'
            WHEN d > 0 THEN 'OVERSUPPLIED' END
            AS status
    FROM trip_ends SEMI JOIN gap_cells USING (h3_cell)
    GROUP BY h3_cell, first_day
)
SELECT
    own.h3_cell, strftime(own.first_day, '%Y-%m') AS pickup_month, own.d AS demand_trips, own.s AS supply_trips,
    own.ratio / 10000 AS supply_demand_ratio, own.status AS month_status, earlier.status AS previous_status
FROM months own
LEFT JOIN months earlier ON earlier.h3_cell = own.h3_cell AND earlier.first_day + INTERVAL 1 MONTH = own.first_day
