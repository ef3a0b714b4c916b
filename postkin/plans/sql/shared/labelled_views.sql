-- Each signed-in view, and whether a like followed within the hour.
SELECT *, EXISTS (
    SELECT 1 FROM like_events l
    WHERE l.user_id = v.viewer_id AND l.tweet_id = v.tweet_id
      AND l.ts BETWEEN v.shown_at AND v.shown_at + INTERVAL 1 HOUR
) AS liked
FROM feed_views v
WHERE viewer_id IS NOT NULL
