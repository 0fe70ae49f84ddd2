SELECT * FROM incoming_trips
