-- uses: lookup_sides
SELECT
    h3_cell, ((side + 6 - arg_max(side, py) OVER (PARTITION BY h3_cell)) % 6)::INT AS corner_no,
    px AS corner_lng, py AS corner_lat, lng AS centre_lng, lat AS centre_lat
FROM lookup_sides
