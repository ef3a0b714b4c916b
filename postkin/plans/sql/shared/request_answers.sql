-- The best authors for each request.
SELECT request_id, user_id, seed_tweet_id, recommended_user, max(similarity) AS score,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, recommended_user)::INT AS rank
FROM rec_requests JOIN edges ON tweet_id = seed_tweet_id
WHERE user_id NOT IN (post_owner, recommended_user)
GROUP BY request_id, user_id, seed_tweet_id, recommended_user, top_k
QUALIFY rank <= coalesce(top_k, 5)
