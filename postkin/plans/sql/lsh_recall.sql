WITH signed_queries AS (
    SELECT query_id, unit, string_agg((list_dot_product(embedding, weights) > 0)::INT, '' ORDER BY plane_no) AS digits
    FROM unit_queries, hyperplanes
    WHERE norm > 0
    GROUP BY query_id, unit
), compared AS (
    SELECT q.digits AS query_digits, p.digits AS post_digits, row_number() OVER (
        PARTITION BY query_id ORDER BY round(list_dot_product(q.unit, p.unit), 6) DESC, tweet_id
    ) <= 5 AS is_true
    FROM signed_queries q JOIN vector_posts p ON p.norm > 0
), judged AS (
    SELECT n_bits, n_tables, is_true, list_bool_or(list_transform(
        range(n_tables), lambda t: substr(query_digits, 10 * t + 1, n_bits) = substr(post_digits, 10 * t + 1, n_bits)
    )) AS is_candidate
    FROM (SELECT * FROM unnest([4, 6, 8, 10]) lengths(n_bits), unnest([1, 2, 4, 8]) counts(n_tables))
    LEFT JOIN compared ON true
)
SELECT n_bits, n_tables, count(*) FILTER (is_candidate) AS n_candidates,
       count(*) FILTER (is_candidate AND is_true) AS n_found, n_found / nullif(count(*) FILTER (is_true), 0) AS recall
FROM judged
GROUP BY n_bits, n_tables
