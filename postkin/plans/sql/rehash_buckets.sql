SELECT tweet_id, hash_key AS old_key, array_to_string(string_split(digits[11:20], ''), '_') AS new_key,
       count(*) OVER (PARTITION BY digits[11:20]) - 1 AS n_mates,
       count(*) OVER (PARTITION BY digits[:20]) - 1 AS n_kept
FROM vector_posts
