SELECT file_name, line_no, line FROM matched_frames JOIN csv_lines USING (message_id)
