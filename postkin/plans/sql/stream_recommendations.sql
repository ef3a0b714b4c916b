SELECT user_id, seed_tweet_id, coalesce(list(recommended_user ORDER BY rank) FILTER (rank > 0), []) AS recommended
FROM latest_seeds LEFT JOIN latest_answers USING (user_id, seed_tweet_id)
GROUP BY user_id, seed_tweet_id
