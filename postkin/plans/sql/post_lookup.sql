SELECT request_id, r.tweet_id, line_id IS NOT NULL AS found, p.user_id AS author, text
FROM rec_requests r LEFT JOIN first_lines p USING (tweet_id)
