SELECT user_id, recommended_user, max(score) AS score, count(*) AS n_seeds,
       row_number() OVER (PARTITION BY user_id ORDER BY max(o.score) DESC, recommended_user)::INT AS rank
FROM (SELECT * EXCLUDE (rank) FROM like_offers) o
GROUP BY user_id, recommended_user
QUALIFY rank <= 5
