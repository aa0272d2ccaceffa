SELECT * REPLACE (if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon) FROM decoded_responses
