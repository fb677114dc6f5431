-- Pairs of lookup cells at most two steps apart, by the squared distance of their centres on the lattice.
-- uses: city_cells
WITH listed AS (FROM city_cells WHERE h3_cell IN (SELECT h3_res8 FROM zone_lookup))
SELECT a.h3_cell, b.h3_cell AS neighbour, pow(a.i - b.i, 2) - (a.i - b.i) * (a.j - b.j) + pow(a.j - b.j, 2) AS apart
FROM listed a
JOIN listed b ON b.i BETWEEN a.i - 2 AND a.i + 2
WHERE apart BETWEEN 1 AND 4
