WITH trials AS (
    SELECT user_id, tweet_id AS seed_tweet_id, ts,
           lead(author) OVER (PARTITION BY user_id ORDER BY ts, like_id) AS next_author
    FROM accepted_likes
    QUALIFY next_author IS NOT NULL
), outcomes AS (
    SELECT ts, count(rank) > 0 AS answered, min(rank) FILTER (recommended_user = next_author AND rank <= 5) AS place
    FROM trials LEFT JOIN like_offers USING (user_id, seed_tweet_id)
    GROUP BY user_id, seed_tweet_id, ts
)
SELECT ts::DATE AS like_date, count(*) AS n_trials, count(*) FILTER (answered) AS n_answered, count(place) AS n_hits,
       avg(coalesce(1 / place, 0)) AS mrr
FROM outcomes
GROUP BY like_date
