WITH lengths AS (
    SELECT range::INT AS n_bits FROM range(4, 25)
), sizes AS (
    SELECT n_bits, count(*) AS n FROM vector_posts, lengths GROUP BY n_bits, digits[:n_bits]
)
SELECT n_bits, count(n) AS n_buckets, coalesce(max(n), 0) AS largest_bucket, count(*) FILTER (n = 1) AS n_alone,
       coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_pairs
FROM lengths LEFT JOIN sizes USING (n_bits)
GROUP BY n_bits
