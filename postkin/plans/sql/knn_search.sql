SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, tweet_id)::INT AS rank,
       tweet_id, user_id, distance
FROM (
    SELECT query_id, tweet_id, user_id, round(list_distance(q.unit, p.unit) ** 2, 6) AS distance
    FROM unit_queries q JOIN vector_posts p ON true
)
QUALIFY rank <= 5
