-- uses: gap_cells
SELECT
    upper(status_label) AS zone_status, status_label, count(h3_cell) AS cell_count,
    100 * count(h3_cell) / (SELECT nullif(count(*), 0) FROM gap_cells) AS cell_pct
FROM (VALUES ('Undersupplied'), ('Balanced'), ('Oversupplied')) labels (status_label)
LEFT JOIN gap_cells ON gap_cells.zone_status = upper(status_label)
GROUP BY status_label
