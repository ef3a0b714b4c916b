SELECT post_owner AS user_id_1, recommended_user AS user_id_2, max(similarity) AS score,
       count(DISTINCT list_sort([seed_tweet_id, other_tweet_id])) AS n_post_pairs
FROM edges
WHERE post_owner < recommended_user AND seed_tweet_id <> other_tweet_id
GROUP BY post_owner, recommended_user
