WITH posts AS (
    SELECT * FROM signed_vectors
    WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id, row_id) = 1
), pairs AS (
    SELECT greatest(a.batch_id, b.batch_id) AS batch_id, count(*) AS n,
           sum(round(list_dot_product(a.unit, b.unit), 6)) AS total
    FROM posts a JOIN posts b ON a.hash_key = b.hash_key AND a.tweet_id < b.tweet_id
    GROUP BY ALL
)
SELECT batch_id, count(*) AS n_posts, coalesce(n, 0) AS n_pairs, coalesce(total, 0) AS similarity_sum
FROM posts LEFT JOIN pairs USING (batch_id)
GROUP BY batch_id, n, total
