SELECT request_id, coalesce(list(recommended_user ORDER BY rank) FILTER (rank > 0), []) AS recommended
FROM rec_requests LEFT JOIN request_answers USING (request_id)
GROUP BY request_id
