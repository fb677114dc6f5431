-- uses: priced_cells lookup_sides
WITH flat AS (
    SELECT
        hub_id, hub_name, h3_cell,
        (px - hub.lng) * cos(radians(hub.lat)) AS x, py - hub.lat AS y,
        (qx - px) * cos(radians(hub.lat)) AS dx, qy - py AS dy,
        greatest(0, least(1, -(x * dx + y * dy) / (dx * dx + dy * dy))) AS t
    FROM (FROM transit_hubs WHERE abs(lng) <= 180 AND abs(lat) <= 90) hub
    JOIN lookup_sides cell ON 800 >= 2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(cell.lat - hub.lat) / 2), 2)
        + cos(radians(cell.lat)) * cos(radians(hub.lat)) * pow(sin(radians(cell.lng - hub.lng) / 2), 2)
    ))
)
SELECT
    hub_id, hub_name, h3_cell, zone_name, borough, (loss_cents + 50) // 100 AS revenue_loss,
    if(
        min(x * dy - y * dx) >= 0, 0, round(6371008.8 * radians(min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2)))))
    )::BIGINT
        AS distance_meters
FROM flat
JOIN priced_cells USING (h3_cell)
WHERE zone_status = 'UNDERSUPPLIED'
GROUP BY ALL
