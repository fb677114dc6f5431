-- The six sides, from (px, py) to (qx, qy), of every cell of the lookup.
-- uses: city_cells
SELECT
    h3_cell, lng, lat, side, corners,
    corners[side][1] AS px, corners[side][2] AS py, corners[side % 6 + 1][1] AS qx, corners[side % 6 + 1][2] AS qy
FROM (SELECT *, unnest(range(1, 7)) AS side FROM city_cells WHERE h3_cell IN (SELECT h3_res8 FROM zone_lookup))
