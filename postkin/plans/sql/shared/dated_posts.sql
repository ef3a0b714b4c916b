-- The posts, marked as new if they belong to the newest batch.
SELECT *, batch_id = max(batch_id) OVER () AS is_new FROM vector_posts
