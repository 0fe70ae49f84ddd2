SELECT DISTINCT * EXCLUDE (file_name) FROM published_values
