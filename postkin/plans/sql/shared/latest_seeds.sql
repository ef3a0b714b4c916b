-- The post that each user liked last.
SELECT user_id, tweet_id AS seed_tweet_id, ts, count(*) OVER (PARTITION BY user_id) AS n_likes
FROM accepted_likes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, like_id DESC) = 1
