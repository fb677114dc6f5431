-- The named cells with their loss in whole cents.
-- uses: named_cells cell_rates
SELECT
    named_cells.*, ratio, unmet,
    if(ratio < 9000, cents, 0) AS loss_cents,
    if(ratio < 9000, (d * unmet + 5000) // 10000, 0) AS lost_trips
FROM named_cells
JOIN cell_rates USING (h3_cell)
