SELECT * EXCLUDE (duration), duration AS trip_duration_minutes FROM valid_raw_trips
