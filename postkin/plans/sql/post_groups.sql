WITH RECURSIVE links AS (
    SELECT DISTINCT seed_tweet_id, other_tweet_id FROM edges WHERE similarity >= 0.8 AND seed_tweet_id <> other_tweet_id
), reached AS (
    -- Only a post without a lower neighbour can be the lowest of its group.
    SELECT seed_tweet_id AS tweet_id, seed_tweet_id AS origin
    FROM links GROUP BY seed_tweet_id HAVING seed_tweet_id < min(other_tweet_id)
    UNION
    SELECT other_tweet_id, origin FROM reached JOIN links ON tweet_id = seed_tweet_id
)
SELECT tweet_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached
GROUP BY tweet_id
