SELECT tweet_id, array_to_string(string_split(digits[:n_bits], ''), '_') AS hash_key, n_bits::INT AS n_bits, bucket_size
FROM (
    SELECT tweet_id, digits, n_bits, count(*) OVER (PARTITION BY digits[:n_bits]) AS bucket_size
    FROM vector_posts, range(1, 81) lengths(n_bits)
)
WHERE bucket_size <= 32 OR n_bits = 80
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY n_bits) = 1
