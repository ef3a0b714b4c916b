-- Each message with its status and fields.
SELECT * EXCLUDE (body),
       CASE WHEN body IS NULL THEN 'unreadable'
            WHEN tweet_id IS NULL THEN 'bad_id'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN text IS NULL THEN 'no_text'
            ELSE 'ok' END AS status
FROM (
    SELECT * EXCLUDE (content),
           CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS body,
           if(json_type(body, '$.tweet_id') LIKE '%BIGINT', try((body ->> 'tweet_id')::BIGINT), NULL) AS tweet_id,
           body ->> 'user_id' AS user_id,
           body ->> 'text' AS text,
           body ->> 'lang' AS lang,
           if(json_type(body, '$.reply_to') LIKE '%BIGINT', try((body ->> 'reply_to')::BIGINT), NULL) AS reply_to
    FROM (SELECT *, try(decode(value)) AS content FROM post_messages)
)
