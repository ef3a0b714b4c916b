SELECT recommended_user, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (rank = 1) AS n_first, n_requests / sum(n_requests) OVER () AS share
FROM request_answers
GROUP BY recommended_user
