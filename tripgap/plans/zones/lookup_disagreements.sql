-- uses: zone_cell_lookup city_cells clean_trips
WITH compared AS (
    SELECT location_id, listed.h3_res8 AS listed_cell, derived.h3_res8 AS centroid_cell
    FROM zone_lookup listed
    FULL JOIN zone_cell_lookup derived USING (location_id)
)
SELECT
    compared.*,
    if(listed_cell IS NULL, 'NOT_LISTED', if(centroid_cell IS NULL, 'NO_OUTLINE', 'OTHER_CELL')) AS finding,
    ((abs(a.i - b.i) + abs(a.j - b.j) + abs(a.i - b.i - a.j + b.j)) // 2)::INT AS steps_apart,
    (SELECT count(*) FROM clean_trips WHERE pulocationid = location_id) AS demand_trips,
    (SELECT count(*) FROM clean_trips WHERE dolocationid = location_id) AS supply_trips
FROM compared
LEFT JOIN city_cells a ON a.h3_cell = listed_cell
LEFT JOIN city_cells b ON b.h3_cell = centroid_cell
WHERE listed_cell IS DISTINCT FROM centroid_cell
