SELECT seed_tweet_id, row_number() OVER (
    PARTITION BY seed_tweet_id ORDER BY similarity DESC, other_tweet_id, recommended_user, post_owner
)::INT AS rank, post_owner, other_tweet_id, recommended_user, similarity
FROM edges
WHERE seed_tweet_id IN (SELECT tweet_id FROM rec_requests)
