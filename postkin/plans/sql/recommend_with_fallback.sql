WITH popular AS (
    SELECT author AS recommended_user, count(*) AS n_likes FROM accepted_likes GROUP BY author
), options AS (
    SELECT user_id, recommended_user, score, n_likes
    FROM (SELECT DISTINCT user_id FROM post_log) JOIN popular ON user_id <> recommended_user
    FULL JOIN latest_answers USING (user_id, recommended_user)
    WHERE user_id IN (SELECT user_id FROM post_log)
)
SELECT user_id, recommended_user, score, if(score IS NULL, 'popular', 'similar') AS origin, row_number() OVER (
    PARTITION BY user_id ORDER BY score DESC NULLS LAST, if(score IS NULL, n_likes, 0) DESC, recommended_user
)::INT AS rank
FROM options
QUALIFY rank <= 5
