WITH posts AS (
    SELECT m.tweet_id, m.user_id, unit, hash_key
    FROM valid_messages m JOIN signed_vectors v ON m.tweet_id = v.tweet_id
    QUALIFY row_number() OVER (PARTITION BY m.tweet_id ORDER BY message_id, row_id) = 1
)
SELECT a.tweet_id AS tweet_id_1, a.user_id AS user_id_1, b.tweet_id AS tweet_id_2, b.user_id AS user_id_2,
       round(list_dot_product(a.unit, b.unit), 6) + 0.0 AS similarity
FROM posts a JOIN posts b ON a.hash_key = b.hash_key AND a.tweet_id < b.tweet_id
