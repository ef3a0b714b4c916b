SELECT hash_key, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors, count(DISTINCT batch_id) AS n_batches,
       min(tweet_id) AS min_tweet_id, max(tweet_id) AS max_tweet_id
FROM vector_posts
GROUP BY hash_key
