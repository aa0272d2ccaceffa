SELECT * FROM live_outages
