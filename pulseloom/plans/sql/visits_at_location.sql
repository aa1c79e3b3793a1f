SELECT * FROM bed_history WHERE location_string IN (SELECT location_string FROM requests)
