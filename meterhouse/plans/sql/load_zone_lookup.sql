SELECT * FROM new_zones
