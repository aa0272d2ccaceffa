SELECT DISTINCT * EXCLUDE (reading_id, received_at) FROM finite_readings
