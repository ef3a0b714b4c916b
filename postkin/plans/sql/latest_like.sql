SELECT * FROM latest_seeds
