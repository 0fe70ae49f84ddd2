-- The input of the reports and models whose results are checked by brute force instead of SQL.
SELECT * FROM valid_trips
