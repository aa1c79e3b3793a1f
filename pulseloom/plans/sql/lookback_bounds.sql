SELECT message_id, window_start, window_end FROM valid_frames
