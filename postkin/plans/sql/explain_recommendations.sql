SELECT request_id, recommended_user, similarity AS score, other_tweet_id AS via_tweet_id,
       seed.text AS seed_text, via.text AS via_text
FROM rec_requests r
JOIN edges ON r.tweet_id = seed_tweet_id
LEFT JOIN first_lines seed ON seed.tweet_id = seed_tweet_id
LEFT JOIN first_lines via ON via.tweet_id = other_tweet_id
WHERE r.user_id NOT IN (post_owner, recommended_user)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, recommended_user, other_tweet_id) = 1
