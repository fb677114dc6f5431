-- uses: priced_cells
SELECT
    coalesce(sum(loss_cents), 0) / 100 AS total_loss_usd,
    count(*) AS cell_count,
    count(*) FILTER (zone_status = 'UNDERSUPPLIED') AS undersupplied_cells,
    count(*) FILTER (zone_status = 'OVERSUPPLIED') AS oversupplied_cells,
    100 * undersupplied_cells / nullif(cell_count, 0) AS undersupplied_pct,
    100 * oversupplied_cells / nullif(cell_count, 0) AS oversupplied_pct
FROM priced_cells
