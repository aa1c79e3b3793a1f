SELECT message_id, observation_time, observed_at FROM valid_frames
