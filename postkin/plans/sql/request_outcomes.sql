WITH counted AS (
    SELECT request_id, coalesce(top_k, 5) AS k, user_id IS NULL OR tweet_id IS NULL OR k < 0 AS is_invalid,
           count(seed_tweet_id) AS n_edges, bool_and(post_owner = user_id) AS is_own,
           count(DISTINCT recommended_user) FILTER (user_id NOT IN (post_owner, recommended_user)) AS n_offered
    FROM rec_requests LEFT JOIN edges ON tweet_id = seed_tweet_id
    GROUP BY request_id, user_id, tweet_id, top_k
)
SELECT request_id, if(is_invalid, 0, n_offered) AS n_authors,
       CASE WHEN is_invalid THEN 'invalid'
            WHEN n_edges = 0 THEN 'no_edges'
            WHEN is_own THEN 'own_post'
            WHEN n_offered = 0 THEN 'none_left'
            WHEN n_offered < k THEN 'short'
            ELSE 'full' END AS outcome
FROM counted
