SELECT message_id, m.status, v.tweet_id, v.user_id, v.text
FROM decoded_messages m LEFT JOIN valid_messages v USING (message_id)
