SELECT tweet_id, user_id, batch_id, hash_key FROM touched_posts
