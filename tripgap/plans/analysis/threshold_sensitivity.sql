-- uses: cell_rates
SELECT
    min_demand, band_pct,
    count(*) FILTER (ratio < 10000 - 100 * band_pct) AS undersupplied_cells,
    count(*) FILTER (abs(ratio - 10000) <= 100 * band_pct) AS balanced_cells,
    count(*) FILTER (ratio > 10000 + 100 * band_pct) AS oversupplied_cells,
    coalesce(sum(cents) FILTER (ratio < 10000 - 100 * band_pct), 0) / 100 AS total_loss_usd
FROM (SELECT *, unnest([5, 10, 20]) AS band_pct FROM (SELECT unnest([100, 500, 1000]) AS min_demand))
LEFT JOIN cell_rates ON d >= min_demand
GROUP BY min_demand, band_pct
