-- Each user's first like of each logged post.
SELECT l.user_id, l.tweet_id, p.user_id AS author, l.like_id, l.ts
FROM like_events l JOIN first_lines p ON l.tweet_id = p.tweet_id
WHERE l.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.user_id, l.tweet_id ORDER BY l.ts, l.like_id) = 1
