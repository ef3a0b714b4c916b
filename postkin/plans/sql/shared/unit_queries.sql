-- The usable search vectors with their length and their direction.
SELECT *, list_transform(embedding, lambda x: x / if(norm = 0, 1, norm)) AS unit
FROM (
    SELECT query_id, embedding::DOUBLE[] AS embedding,
           sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) AS norm
    FROM search_vectors
    WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
)
