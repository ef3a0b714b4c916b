WITH logged AS (
    SELECT * FROM post_log QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_id DESC) = 1
), sent AS (
    SELECT * FROM valid_messages QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY message_id DESC) = 1
)
SELECT tweet_id, coalesce(s.user_id, l.user_id) AS user_id, coalesce(s.text, l.text) AS text,
       CASE WHEN line_id IS NULL THEN 'inserted'
            WHEN message_id IS NULL OR (s.user_id = l.user_id AND s.text = l.text) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM logged l FULL JOIN sent s USING (tweet_id)
