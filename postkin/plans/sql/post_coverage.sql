SELECT logged_at::DATE AS log_date, count(*) AS n_posts, count(*) FILTER (has_vector) AS n_with_vector,
       count(*) FILTER (has_pairs) AS n_with_pairs, count(*) FILTER (NOT has_vector AND NOT has_pairs) AS n_with_neither
FROM (
    SELECT logged_at,
           tweet_id IN (SELECT tweet_id FROM vector_posts) AS has_vector,
           tweet_id IN (SELECT seed_tweet_id FROM edges WHERE seed_tweet_id <> other_tweet_id) AS has_pairs
    FROM first_lines
)
GROUP BY log_date
