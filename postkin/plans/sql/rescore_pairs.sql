SELECT low AS tweet_id_1, high AS tweet_id_2, stored_similarity,
       round(list_dot_product(a.unit, b.unit), 6) + 0.0 AS similarity
FROM (
    SELECT least(tweet_id_1, tweet_id_2) AS low, greatest(tweet_id_1, tweet_id_2) AS high,
           max(similarity::DOUBLE) FILTER (isfinite(similarity)) AS stored_similarity
    FROM stored_pairs
    WHERE tweet_id_1 <> tweet_id_2
    GROUP BY low, high
)
JOIN vector_posts a ON a.tweet_id = low
JOIN vector_posts b ON b.tweet_id = high
