-- Those rows with their length and their direction; a zero vector stays zero.
SELECT *, list_transform(embedding, lambda x: x / if(norm = 0, 1, norm)) AS unit
FROM (SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS norm FROM finite_vectors)
