-- The posts that were first logged before the default cutoff.
SELECT tweet_id FROM first_lines WHERE logged_at < TIMESTAMP '2025-03-26'
