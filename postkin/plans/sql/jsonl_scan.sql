SELECT tweet_id, user_id, text FROM post_log
