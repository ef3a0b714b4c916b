SELECT DISTINCT viewer_id, tweet_id, user_id AS author
FROM open_sessions s JOIN first_lines p ON viewer_id <> user_id
WHERE NOT EXISTS (SELECT 1 FROM like_events l WHERE l.user_id = s.viewer_id AND l.tweet_id = p.tweet_id)
