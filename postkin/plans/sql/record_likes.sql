SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, like_id) AS ordinal FROM accepted_likes
