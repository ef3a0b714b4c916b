SELECT * FROM latest_answers
