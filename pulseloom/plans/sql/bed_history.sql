SELECT * EXCLUDE (visible_from) FROM recorded_history
