-- Each sound pair from either of its posts.
SELECT tweet_id_1 AS seed_tweet_id, user_id_1 AS post_owner,
       tweet_id_2 AS other_tweet_id, user_id_2 AS recommended_user, similarity
FROM sound_pairs
UNION ALL
SELECT tweet_id_2, user_id_2, tweet_id_1, user_id_1, similarity
FROM sound_pairs
WHERE tweet_id_1 <> tweet_id_2
