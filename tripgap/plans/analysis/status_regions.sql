-- uses: priced_cells cell_neighbours
WITH RECURSIVE reached AS (
    SELECT h3_cell AS origin, h3_cell, zone_status FROM priced_cells
    UNION
    SELECT origin, neighbour, reached.zone_status
    FROM reached
    JOIN cell_neighbours USING (h3_cell)
    JOIN priced_cells beside ON beside.h3_cell = neighbour AND beside.zone_status = reached.zone_status
    WHERE apart = 1
)
SELECT
    h3_cell, zone_status, region_id,
    count(*) OVER (PARTITION BY region_id) AS region_cells,
    sum(loss_cents) OVER (PARTITION BY region_id) / 100 AS region_loss_usd
FROM priced_cells
JOIN (SELECT h3_cell, min(origin) AS region_id FROM reached GROUP BY ALL) USING (h3_cell)
