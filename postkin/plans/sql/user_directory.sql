SELECT user_id, row_number() OVER (ORDER BY user_id) AS ordinal FROM post_log GROUP BY user_id
