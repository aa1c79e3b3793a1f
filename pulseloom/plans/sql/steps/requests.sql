SELECT lookup_id, location_string,
       window_start AT TIME ZONE 'UTC' AS window_start,
       window_end AT TIME ZONE 'UTC' AS window_end
FROM bed_lookups
