SELECT tweet_id, user_id, text FROM first_lines
