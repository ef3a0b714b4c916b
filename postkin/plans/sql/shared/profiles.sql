-- Each author's mean unit vector.
SELECT user_id, max(n_posts) AS n_posts, list(mean ORDER BY coordinate) AS profile
FROM (
    SELECT user_id, coordinate, count(*) AS n_posts, avg(x) AS mean
    FROM (SELECT user_id, unnest(range(384)) AS coordinate, unnest(unit) AS x FROM vector_posts)
    GROUP BY user_id, coordinate
)
GROUP BY user_id
