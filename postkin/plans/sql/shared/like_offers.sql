-- All authors that each accepted like offers to its user, ranked.
SELECT user_id, seed_tweet_id, recommended_user, max(similarity) AS score,
       row_number() OVER (PARTITION BY user_id, seed_tweet_id ORDER BY score DESC, recommended_user)::INT AS rank
FROM accepted_likes JOIN edges ON tweet_id = seed_tweet_id
WHERE user_id NOT IN (post_owner, recommended_user)
GROUP BY user_id, seed_tweet_id, recommended_user
