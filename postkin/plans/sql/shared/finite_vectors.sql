-- The delivered rows whose vector is 384 finite numbers.
SELECT * REPLACE (embedding::DOUBLE[] AS embedding)
FROM post_vectors
WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
