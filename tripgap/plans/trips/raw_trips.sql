-- Both trip tables as one. The union widens each column to the type that holds both layouts.
SELECT * FROM trips_legacy
UNION ALL BY NAME
SELECT * FROM trips
