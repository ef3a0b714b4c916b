-- Each logged post, as its first line gave it.
SELECT * FROM post_log
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_id) = 1
