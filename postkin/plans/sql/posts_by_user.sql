SELECT line_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY line_id) AS ordinal, tweet_id, text
FROM post_log
WHERE user_id IN (SELECT viewer_id FROM feed_views)
