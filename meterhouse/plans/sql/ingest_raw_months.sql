SELECT * FROM incoming_trips WHERE source_year BETWEEN 2015 AND 2017
