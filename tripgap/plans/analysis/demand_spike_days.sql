-- uses: enriched_trips gap_cells
WITH days AS (
    SELECT h3_cell, pickup_date, count(h3_pickup_res8) AS pickups
    FROM (
        SELECT h3_cell, DATE '2023-01-01' + unnest(range(365))::INT AS pickup_date FROM gap_cells
    )
    LEFT JOIN enriched_trips ON h3_pickup_res8 = h3_cell AND tpep_pickup_datetime::DATE = pickup_date
    GROUP BY ALL
),
usual AS (SELECT *, median(pickups) OVER (PARTITION BY h3_cell, isodow(pickup_date)) AS usual_pickups FROM days)
SELECT
    *,
    median(abs(pickups - usual_pickups)) OVER (PARTITION BY h3_cell, isodow(pickup_date)) AS usual_deviation,
    (pickups - usual_pickups) / greatest(usual_deviation, 1) AS score
FROM usual
QUALIFY abs(score) >= 5
