SELECT message_id, tweet_id, user_id, text, lang, reply_to FROM valid_messages
