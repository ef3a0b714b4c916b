SELECT seed_tweet_id AS tweet_id_1, post_owner AS user_id_1,
       other_tweet_id AS tweet_id_2, recommended_user AS user_id_2,
       similarity, count(*) OVER (PARTITION BY tweet_id_1, tweet_id_2) AS n_rows
FROM edges
WHERE tweet_id_1 < tweet_id_2
QUALIFY row_number() OVER (PARTITION BY tweet_id_1, tweet_id_2 ORDER BY similarity DESC, user_id_1, user_id_2) = 1
