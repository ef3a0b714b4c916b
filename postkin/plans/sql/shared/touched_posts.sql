-- The earlier posts whose bucket holds a new one.
SELECT * FROM dated_posts WHERE NOT is_new AND hash_key IN (SELECT hash_key FROM dated_posts WHERE is_new)
