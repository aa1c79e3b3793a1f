SELECT message_id, observed_at::DATE AS export_day FROM valid_frames
