SELECT tweet_id, tweet_id IN (FROM expired_posts) AS expired, max(hash_key) AS hash_key,
       count(*) FILTER (NOT leaves) AS n_kept, count(*) FILTER (leaves) AS n_archived
FROM (
    SELECT unnest(list_distinct([tweet_id_1, tweet_id_2])) AS tweet_id,
           (tweet_id_1 IN (FROM expired_posts) OR tweet_id_2 IN (FROM expired_posts)) IS TRUE AS leaves
    FROM stored_pairs
    UNION ALL BY NAME
    SELECT tweet_id, if(tweet_id IN (FROM expired_posts), NULL, hash_key) AS hash_key FROM vector_posts
)
WHERE tweet_id IS NOT NULL
GROUP BY tweet_id
