-- uses: priced_cells
SELECT
    borough, sum(loss_cents) / 100 AS loss_usd,
    100 * sum(loss_cents) / max(sum(loss_cents)) OVER () AS pct_of_largest,
    CASE WHEN loss_usd > 10000000 THEN 'HIGH' WHEN loss_usd > 1000000 THEN 'MEDIUM' ELSE 'LOW' END AS loss_tier
FROM priced_cells
WHERE zone_status = 'UNDERSUPPLIED' AND borough IS NOT NULL
GROUP BY borough
