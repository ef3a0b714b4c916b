WITH RECURSIVE strong AS (
    SELECT DISTINCT seed_tweet_id, other_tweet_id, recommended_user, similarity FROM edges WHERE similarity >= 0.8
), walks AS (
    SELECT seed_tweet_id AS tweet_id, other_tweet_id AS last_post, recommended_user, similarity AS worth, 1 AS hops
    FROM strong
    WHERE seed_tweet_id IN (SELECT tweet_id FROM rec_requests)
    UNION
    SELECT tweet_id, other_tweet_id, s.recommended_user, worth * similarity, hops + 1
    FROM walks JOIN strong s ON seed_tweet_id = last_post
    WHERE hops < 3
), offers AS (
    SELECT tweet_id, recommended_user, round(max(worth), 6) AS score, min(hops) AS hops
    FROM walks
    WHERE last_post <> tweet_id
    GROUP BY tweet_id, recommended_user
)
SELECT request_id, recommended_user, score, hops,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, recommended_user)::INT AS rank
FROM rec_requests JOIN offers USING (tweet_id)
WHERE user_id <> recommended_user
QUALIFY rank <= coalesce(top_k, 5)
