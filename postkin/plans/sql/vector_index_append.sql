SELECT row_number() OVER (ORDER BY batch_id, row_id) - 1 AS vector_id, row_id, tweet_id, user_id,
       unit::FLOAT[] AS embedding
FROM unit_vectors
WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL
