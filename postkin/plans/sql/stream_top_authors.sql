SELECT seed_tweet_id AS tweet_id, recommended_user, max(similarity) AS score,
       row_number() OVER (PARTITION BY seed_tweet_id ORDER BY score DESC, recommended_user)::INT AS rank
FROM edges
GROUP BY seed_tweet_id, recommended_user
QUALIFY rank <= 6
