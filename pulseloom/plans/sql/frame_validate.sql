SELECT message_id, status FROM judged
