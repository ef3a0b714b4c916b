WITH hashed AS (
    SELECT user_id, profile, sqrt(list_dot_product(profile, profile)) AS norm,
           list(list_dot_product(profile, weights) > 0 ORDER BY plane_no) AS bucket
    FROM profiles JOIN hyperplanes ON plane_no < 10
    GROUP BY user_id, profile
)
SELECT a.user_id, b.user_id AS similar_user,
       coalesce(round(list_dot_product(a.profile, b.profile) / nullif(a.norm * b.norm, 0), 6), 0) + 0.0 AS similarity,
       row_number() OVER (PARTITION BY a.user_id ORDER BY similarity DESC, b.user_id)::INT AS rank
FROM hashed a JOIN hashed b ON a.bucket = b.bucket AND a.user_id <> b.user_id
QUALIFY rank <= 5
