SELECT a.tweet_id AS tweet_id_1, a.user_id AS user_id_1, b.tweet_id AS tweet_id_2, b.user_id AS user_id_2,
       round(list_dot_product(a.unit, b.unit), 6) + 0.0 AS similarity,
       if(a.is_new AND b.is_new, 'batch', 'history') AS origin
FROM dated_posts a JOIN dated_posts b ON a.hash_key = b.hash_key AND a.tweet_id < b.tweet_id
WHERE a.is_new OR b.is_new
