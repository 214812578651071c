SELECT * FROM replied_readings
