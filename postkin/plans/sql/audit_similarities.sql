SELECT CASE WHEN tweet_id_1 IS NULL OR user_id_1 IS NULL OR tweet_id_2 IS NULL OR user_id_2 IS NULL
                 OR similarity IS NULL THEN 'incomplete'
            WHEN similarity::DOUBLE NOT BETWEEN -1.001 AND 1.001 THEN 'bad_score'
            WHEN tweet_id_1 = tweet_id_2 THEN 'self_pair'
            WHEN a.tweet_id IS NULL OR b.tweet_id IS NULL THEN 'unknown_post'
            WHEN a.user_id <> user_id_1 OR b.user_id <> user_id_2 THEN 'wrong_author'
            ELSE 'ok' END AS finding,
       count(*) AS n_rows,
       count(DISTINCT (tweet_id_1, user_id_1, tweet_id_2, user_id_2, similarity)) AS n_distinct
FROM stored_pairs
LEFT JOIN first_lines a ON a.tweet_id = tweet_id_1
LEFT JOIN first_lines b ON b.tweet_id = tweet_id_2
GROUP BY finding
