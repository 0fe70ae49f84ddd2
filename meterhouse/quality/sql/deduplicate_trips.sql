SELECT * EXCLUDE (file_name), count(*) AS copies, count(DISTINCT file_name) AS files, min(file_name) AS first_file
FROM published_values
GROUP BY ALL
