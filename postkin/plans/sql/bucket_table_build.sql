SELECT tweet_id, user_id, batch_id, string_split(hash_key, '_')::INT[] AS bits, hash_key FROM vector_posts
