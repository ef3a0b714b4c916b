SELECT l.*, ts < logged_at AS early FROM accepted_likes l JOIN first_lines USING (tweet_id)
