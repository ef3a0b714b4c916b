SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vector_id)::INT AS rank,
       vector_id, tweet_id, hits.user_id, text, distance
FROM (
    SELECT query_id, vector_id, tweet_id, user_id, round(list_distance(unit, stored) ** 2, 6) AS distance
    FROM unit_queries JOIN (
        SELECT row_number() OVER (ORDER BY batch_id, row_id) - 1 AS vector_id, tweet_id, user_id,
               unit::FLOAT[]::DOUBLE[] AS stored
        FROM unit_vectors
        WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL
    ) ON true
) hits LEFT JOIN first_lines USING (tweet_id)
QUALIFY rank <= 5
