-- Every resolution-8 H3 cell in and around the city box, with its centre and its anticlockwise corners.
-- Ids are grown digit by digit from base cell 21, keeping only the branches that lead towards the city. Places
-- come from bearing and distance, whereas the library uses vectors, so that the two check each other.
WITH RECURSIVE tree AS (
    SELECT 0 AS level, 21::BIGINT AS digits, -1 AS i, -1 AS j
    UNION ALL
    SELECT
        level + 1,
        digits * 8 + digit,
        if(level % 2 = 0, 2 * i + j, 3 * i - j) + digit // 4 - digit % 2,
        if(level % 2 = 0, 3 * j - i, i + 2 * j) + digit // 2 % 2 - digit % 2
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS digit FROM tree)
    WHERE level < 8 AND (level != 4 OR (abs(i + 49) <= 2 AND abs(j + 42) <= 2))
),
spots AS (
    SELECT
        digits, i, j, corner,
        i - j / 2 + if(corner < 0, 0, cos(radians(30 + 60 * corner)) / sqrt(3)) AS x,
        j * sqrt(3) / 2 + if(corner < 0, 0, sin(radians(30 + 60 * corner)) / sqrt(3)) AS y,
        atan(sqrt(x * x + y * y) * (3 - sqrt(5)) / 2 / 2401) AS arc,
        0.780213654393430055::DOUBLE - atan2(y, x) AS bearing,
        1.054751253523952054::DOUBLE AS face_lat,
        asin(sin(face_lat) * cos(arc) + cos(face_lat) * sin(arc) * cos(bearing)) AS phi,
        asin(sin(bearing) * sin(arc) / cos(phi)) - 1.347517358900396623::DOUBLE AS lam
    FROM (SELECT *, unnest(range(-1, 6)) AS corner FROM tree WHERE level = 8)
)
SELECT
    printf('88%013x', (digits << 21) + 2097151) AS h3_cell,
    printf('87%013x', (digits // 8 << 24) + 16777215) AS parent,
    i, j,
    degrees(arg_min(lam, corner)) AS lng,
    degrees(arg_min(phi, corner)) AS lat,
    list([degrees(lam), degrees(phi)] ORDER BY corner)[2:] AS corners
FROM spots
GROUP BY digits, i, j
HAVING lng BETWEEN -74.36 AND -73.60 AND lat BETWEEN 40.39 AND 41.02
