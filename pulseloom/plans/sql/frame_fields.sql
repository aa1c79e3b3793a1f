SELECT message_id, location_string, source_system, unit, sampling_rate, observation_time
FROM valid_frames
