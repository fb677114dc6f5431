SELECT osm_id, CASE
    WHEN tags['oneway'] IN ('yes', 'true', '1') THEN 'forward'
    WHEN tags['oneway'] IN ('-1', 'reverse') THEN 'backward'
    WHEN tags['oneway'] IN ('no', 'false', '0') THEN 'both'
    WHEN tags['highway'] = 'motorway' OR tags['junction'] = 'roundabout' THEN 'forward'
    ELSE 'both'
END AS direction
FROM map_ways
