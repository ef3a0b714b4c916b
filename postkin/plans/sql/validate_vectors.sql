WITH usable AS (
    SELECT row_id, norm, row_number() OVER (PARTITION BY tweet_id ORDER BY row_id) > 1 AS is_repeat
    FROM unit_vectors
    WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT row_id,
       CASE WHEN tweet_id IS NULL THEN 'no_id'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN embedding IS NULL THEN 'no_vector'
            WHEN len(embedding) <> 384 THEN 'wrong_length'
            WHEN norm IS NULL THEN 'not_finite'
            WHEN is_repeat THEN 'repeat'
            WHEN norm = 0 THEN 'zero'
            ELSE 'ok' END AS status,
       norm
FROM post_vectors LEFT JOIN usable USING (row_id)
