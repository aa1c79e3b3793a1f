SELECT message_id, export_day, file_name FROM matched_frames
