SELECT l.user_id, seed_tweet_id, p.user_id AS recommended_user,
       max(round(list_dot_product(s.unit, p.unit), 6)) + 0.0 AS score,
       row_number() OVER (PARTITION BY l.user_id ORDER BY score DESC, p.user_id)::INT AS rank
FROM latest_seeds l
JOIN vector_posts s ON s.tweet_id = seed_tweet_id
JOIN vector_posts p ON p.hash_key = s.hash_key AND p.tweet_id <> s.tweet_id
WHERE l.user_id NOT IN (s.user_id, p.user_id)
GROUP BY l.user_id, seed_tweet_id, p.user_id
QUALIFY rank <= 5
