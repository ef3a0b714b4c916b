-- Each post, as its first usable row gave it.
SELECT * FROM signed_vectors
WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY row_id) = 1
