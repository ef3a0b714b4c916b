-- Those rows with one digit per saved plane, and the key that the first ten make.
SELECT *, array_to_string(string_split(digits[:10], ''), '_') AS hash_key
FROM unit_vectors
JOIN (
    SELECT row_id, string_agg((list_dot_product(embedding, weights) > 0)::INT, '' ORDER BY plane_no) AS digits
    FROM finite_vectors, hyperplanes
    GROUP BY row_id
) USING (row_id)
