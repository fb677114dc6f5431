SELECT osm_id, tags['highway'] AS highway, tags['name'] AS street_name
FROM map_ways
WHERE regexp_full_match(
    highway, '(motorway|trunk|primary|secondary|tertiary)(_link)?|residential|unclassified|living_street'
)
