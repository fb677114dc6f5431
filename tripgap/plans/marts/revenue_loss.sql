-- uses: priced_cells
SELECT
    * EXCLUDE (undersupply_frequency, active_time_buckets, ratio, unmet, loss_cents, lost_trips),
    loss_cents / 100 AS estimated_revenue_loss_usd,
    lost_trips::DOUBLE AS estimated_unmet_trips,
    (SELECT sum(loss_cents) / 100 FROM priced_cells) AS total_revenue_loss_usd
FROM priced_cells
