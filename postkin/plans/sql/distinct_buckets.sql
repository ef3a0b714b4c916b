SELECT batch_id, hash_key, count(*) AS n_new,
       (sum(n_new) OVER (PARTITION BY hash_key ORDER BY batch_id) - n_new)::BIGINT AS n_earlier,
       n_new * n_earlier + n_new * (n_new - 1) // 2 AS n_pairs
FROM vector_posts
GROUP BY batch_id, hash_key
