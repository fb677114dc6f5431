-- uses: indexed_places distinct_zones
SELECT location_id, h3_cell AS h3_res8, zone_name, borough
FROM distinct_zones
JOIN indexed_places ON kind = 'zone' AND id = location_id
