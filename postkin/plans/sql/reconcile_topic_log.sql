SELECT tweet_id, count(line_id) AS n_lines, count(message_id) AS n_messages,
       count(DISTINCT [user_id, text]) AS n_versions, count(DISTINCT user_id) AS n_authors,
       CASE WHEN n_messages = 0 THEN 'log_only'
            WHEN n_lines = 0 THEN 'topic_only'
            WHEN arg_min([user_id, text], line_id) = arg_min([user_id, text], message_id) THEN 'same'
            ELSE 'differs' END AS status
FROM (
    SELECT tweet_id, user_id, text, line_id FROM post_log
    UNION ALL BY NAME
    SELECT tweet_id, user_id, text, message_id FROM valid_messages
)
GROUP BY tweet_id
